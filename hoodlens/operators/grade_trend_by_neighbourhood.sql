-- Strictly matched graded permits per Nevada neighbourhood, snapshot day and normalised grade.
WITH b AS (SELECT * FROM business WHERE lower(state) = 'nv'),
p AS (SELECT * FROM inspection WHERE current_grade IS NOT NULL)
SELECT lower(b.city) AS city, lower(b.state) AS state, lower(b.postal_code) AS postal_code, p.ds,
       upper(trim(p.current_grade, ' ')) AS grade, count(DISTINCT p.permit_number) AS permits
FROM b JOIN p
  ON lower(b.name) = lower(p.restaurant_name) AND b.postal_code = left(p.zip_code, 5)
 AND lower(trim(b.address, ' ')) = lower(trim(p.address, ' '))
GROUP BY ALL
