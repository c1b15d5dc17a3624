-- Strictly matched graded permits of the latest day per Nevada neighbourhood and normalised grade.
WITH strict_pairs AS (
    SELECT b.business_id, b.city, b.state, b.postal_code, b.stars, b.categories, p.permit_number,
           CASE WHEN regexp_full_match(p.current_demerits, '[+-]?[0-9]+') THEN TRY_CAST(p.current_demerits AS INTEGER) END AS demerits, upper(trim(p.current_grade, ' ')) AS grade
    FROM (SELECT * FROM business WHERE lower(state) = 'nv') b
    JOIN (SELECT * FROM inspection WHERE ds = (SELECT max(ds) FROM inspection) AND current_grade IS NOT NULL) p
      ON lower(b.name) = lower(p.restaurant_name) AND b.postal_code = left(p.zip_code, 5)
    AND lower(trim(b.address, ' ')) = lower(trim(p.address, ' '))
)
SELECT lower(city) AS city, lower(state) AS state, lower(postal_code) AS postal_code, grade,
       count(DISTINCT permit_number) AS permits
FROM strict_pairs
GROUP BY ALL
