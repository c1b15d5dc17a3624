-- Nevada name-and-ZIP groups with several businesses and their graded permits of the latest day.
WITH groups AS (
    SELECT lower(name) AS name, postal_code, count(DISTINCT business_id) AS businesses
    FROM business
    WHERE lower(state) = 'nv' AND name IS NOT NULL AND postal_code IS NOT NULL
    GROUP BY lower(name), postal_code
    HAVING count(DISTINCT business_id) >= 2
),
permits AS (
    SELECT lower(restaurant_name) AS name, zip_code AS postal_code,
           count(DISTINCT permit_number) AS permits
    FROM inspection
    WHERE ds = (SELECT max(ds) FROM inspection) AND current_grade IS NOT NULL
    GROUP BY lower(restaurant_name), zip_code
)
SELECT g.name, g.postal_code, g.businesses, coalesce(p.permits, 0) AS permits
FROM groups g LEFT JOIN permits p ON g.name = p.name AND g.postal_code = p.postal_code
