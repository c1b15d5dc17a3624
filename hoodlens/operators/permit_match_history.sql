-- Per permit and snapshot day, distinct Nevada businesses paired by lower-cased name and exact ZIP.
WITH permits AS (
    SELECT DISTINCT permit_number, ds, lower(restaurant_name) AS k_name, zip_code AS k_zip
    FROM inspection
),
listed AS (
    SELECT DISTINCT business_id, lower(name) AS k_name, postal_code AS k_zip
    FROM business
    WHERE lower(state) = 'nv'
)
SELECT p.permit_number, p.ds, count(DISTINCT l.business_id) AS businesses
FROM permits p
LEFT JOIN listed l ON p.k_name = l.k_name AND p.k_zip = l.k_zip
GROUP BY p.permit_number, p.ds
