-- Nevada business rows paired with graded permits of the latest day by lower-cased name and exact ZIP.
WITH b AS (SELECT * FROM business WHERE lower(state) = 'nv'),
p AS (SELECT * FROM inspection WHERE ds = (SELECT max(ds) FROM inspection) AND current_grade IS NOT NULL)
SELECT lower(b.city) AS city, lower(b.state) AS state, lower(b.name) AS name,
       lower(b.postal_code) AS postal_code, b.longitude, b.latitude, b.stars, b.review_count,
       b.address, p.current_grade, CASE WHEN regexp_full_match(p.current_demerits, '[+-]?[0-9]+') THEN TRY_CAST(p.current_demerits AS INTEGER) END AS current_demerits
FROM b JOIN p ON lower(b.name) = lower(p.restaurant_name) AND b.postal_code = p.zip_code
