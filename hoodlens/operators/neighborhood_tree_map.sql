-- Nested nodes of Nevada: the state, cities, postal codes and category labels.
WITH listings AS (
    SELECT DISTINCT business_id, lower(city) AS city, lower(postal_code) AS postal_code, stars, name,
           postal_code AS zip, address,
           list_distinct(list_filter(list_transform(string_split(coalesce(categories, ''), ','), lambda x: lower(trim(x, ' ' || chr(9) || chr(10) || chr(13)))), lambda x: x <> '')) AS labels
    FROM business
    WHERE lower(state) = 'nv'
),
permits AS (
    SELECT DISTINCT permit_number, lower(restaurant_name) AS name, left(zip_code, 5) AS zip,
           lower(trim(address, ' ')) AS address,
           CASE WHEN regexp_full_match(current_demerits, '[+-]?[0-9]+') THEN TRY_CAST(current_demerits AS INTEGER) END AS demerits
    FROM inspection
    WHERE ds = (SELECT max(ds) FROM inspection) AND current_grade IS NOT NULL
),
nodes AS (
    SELECT business_id, stars, 0 AS level, NULL AS city, NULL AS postal_code, NULL AS category FROM listings
    UNION ALL SELECT business_id, stars, 1, city, NULL, NULL FROM listings
    UNION ALL SELECT business_id, stars, 2, city, postal_code, NULL FROM listings
    UNION ALL SELECT business_id, stars, 3, city, postal_code, unnest(labels) FROM listings
),
matched AS (
    SELECT l.business_id, p.permit_number, p.demerits
    FROM listings l JOIN permits p ON lower(l.name) = p.name AND l.zip = p.zip AND lower(trim(l.address, ' ')) = p.address
),
sizes AS (
    SELECT level, city, postal_code, category, count(*) AS businesses, avg(stars) AS avg_stars FROM nodes GROUP BY ALL
),
inspected AS (
    SELECT level, city, postal_code, category, count(*) AS graded_permits, avg(demerits) AS avg_demerits
    FROM (SELECT DISTINCT level, city, postal_code, category, permit_number, demerits FROM nodes JOIN matched USING (business_id))
    GROUP BY ALL
)
SELECT s.level, s.city, s.postal_code, s.category, businesses, avg_stars,
       coalesce(graded_permits, 0) AS graded_permits, avg_demerits
FROM sizes s LEFT JOIN inspected i
  ON s.level = i.level AND s.city IS NOT DISTINCT FROM i.city AND s.postal_code IS NOT DISTINCT FROM i.postal_code
 AND s.category IS NOT DISTINCT FROM i.category
