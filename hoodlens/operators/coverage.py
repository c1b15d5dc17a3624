"""Reports in SQL over named views of the tables."""

from __future__ import annotations

#: How well inspections cover the listed businesses, over ``business`` and ``inspection``.
#: Both sides are counted per ZIP before they meet; ZIP+4 codes count for their ZIP.
PERMITS_AND_LISTINGS_BY_ZIP = """
WITH listed AS (
    SELECT left(trim(postal_code), 5) AS zip, count(DISTINCT business_id) AS businesses
    FROM business
    WHERE trim(postal_code) RLIKE '^[0-9]{5}'
    GROUP BY 1
), inspected AS (
    SELECT left(trim(zip_code), 5) AS zip, count(DISTINCT permit_number) AS permits
    FROM inspection
    WHERE ds = (SELECT max(ds) FROM inspection) AND trim(zip_code) RLIKE '^[0-9]{5}'
    GROUP BY 1
)
SELECT zip, coalesce(businesses, 0) AS businesses, coalesce(permits, 0) AS permits
FROM listed FULL JOIN inspected USING (zip)
"""

#: Nevada's cities compared, over ``business``, ``checkin`` (one row per visit) and
#: ``restaurant`` (one day's permits).  Everything is counted before it is joined.
NEVADA_CITIES = """
WITH listed AS (
    SELECT DISTINCT business_id, lower(trim(city)) AS city, stars
    FROM business
    WHERE lower(state) = 'nv' AND trim(city) <> ''
), visits AS (
    SELECT business_id, count(*) AS visits
    FROM checkin
    GROUP BY business_id
), cities AS (
    SELECT city, count(*) AS businesses, avg(stars) AS avg_stars, coalesce(sum(visits), 0) AS checkins
    FROM listed LEFT JOIN visits USING (business_id)
    GROUP BY city
), inspected AS (
    SELECT lower(trim(city_name)) AS city, count(DISTINCT permit_number) AS permits,
           count(DISTINCT CASE WHEN upper(trim(current_grade)) = 'A' THEN permit_number END) AS a_permits
    FROM restaurant
    GROUP BY 1
)
SELECT city, businesses, avg_stars, checkins, coalesce(permits, 0) AS permits, coalesce(a_permits, 0) AS a_permits
FROM cities LEFT JOIN inspected USING (city)
"""
