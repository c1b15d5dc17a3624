-- One profile row per Nevada neighbourhood: business mix, stars, check-in hours and inspections.
WITH tokens AS (
    SELECT business_id, unnest(regexp_split_to_array(date, ',\s*')) AS token
    FROM checkin
),
times AS (
    SELECT business_id, token, CASE WHEN regexp_full_match(token, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime(token, '%Y-%m-%d %H:%M:%S') END AS checkin_time
    FROM tokens
),
per_business AS (
    SELECT business_id, greatest(count(checkin_time) - 1, 0) AS n,
           coalesce(date_diff('second', min(checkin_time), max(checkin_time)), 0) AS s
    FROM times
    GROUP BY business_id
),
nb AS (
    SELECT DISTINCT business_id, lower(city) AS city, lower(state) AS state,
           lower(postal_code) AS postal_code
    FROM business
),
hours AS (
    SELECT city, state, postal_code,
           CASE WHEN sum(n) = 0 THEN NULL ELSE sum(s) / sum(n) / 3600 END AS avg_hour
    FROM nb JOIN per_business USING (business_id)
    GROUP BY city, state, postal_code
),
listings AS (
    SELECT DISTINCT business_id, lower(city) AS city, lower(state) AS state,
           lower(postal_code) AS postal_code, stars,
           list_transform(string_split(categories, ','), lambda x: lower(trim(x, ' ' || chr(9) || chr(10) || chr(13)))) AS labels
    FROM business
    WHERE lower(state) = 'nv'
),
mix AS (
    SELECT city, state, postal_code, count(*) AS business_count,
           count(*) FILTER (WHERE list_contains(labels, 'restaurants')) AS restaurant_count,
           count(*) FILTER (WHERE list_contains(labels, 'bars')) AS bar_count,
           count(*) FILTER (WHERE len(list_filter(labels, lambda x: suffix(x, 'salons'))) > 0) AS salon_count,
           avg(stars) AS avg_stars
    FROM listings
    GROUP BY city, state, postal_code
),
strict_pairs AS (
    SELECT b.business_id, b.city, b.state, b.postal_code, b.stars, b.categories, p.permit_number,
           CASE WHEN regexp_full_match(p.current_demerits, '[+-]?[0-9]+') THEN TRY_CAST(p.current_demerits AS INTEGER) END AS demerits
    FROM (SELECT * FROM business WHERE lower(state) = 'nv') b
    JOIN (SELECT * FROM inspection WHERE ds = (SELECT max(ds) FROM inspection) AND current_grade IS NOT NULL) p
      ON lower(b.name) = lower(p.restaurant_name) AND b.postal_code = left(p.zip_code, 5)
    AND lower(trim(b.address, ' ')) = lower(trim(p.address, ' '))
),
permits AS (
    SELECT city, state, postal_code, count(*) AS graded_permits, avg(demerits) AS avg_demerits
    FROM (SELECT DISTINCT lower(city) AS city, lower(state) AS state,
                 lower(postal_code) AS postal_code, permit_number, demerits
          FROM strict_pairs)
    GROUP BY city, state, postal_code
)
SELECT m.city, m.state, m.postal_code, m.business_count, m.restaurant_count, m.bar_count,
       m.salon_count, m.avg_stars, h.avg_hour AS avg_checkin_hours,
       coalesce(p.graded_permits, 0) AS graded_permits, p.avg_demerits
FROM mix m
LEFT JOIN hours h ON m.city IS NOT DISTINCT FROM h.city AND m.state IS NOT DISTINCT FROM h.state AND m.postal_code IS NOT DISTINCT FROM h.postal_code
LEFT JOIN permits p ON m.city IS NOT DISTINCT FROM p.city AND m.state IS NOT DISTINCT FROM p.state AND m.postal_code IS NOT DISTINCT FROM p.postal_code
