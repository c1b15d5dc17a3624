-- Permits of the latest day that no Nevada business matches strictly.
WITH p AS (
    SELECT DISTINCT permit_number, restaurant_name, address, zip_code
    FROM inspection WHERE ds = (SELECT max(ds) FROM inspection)
),
b AS (
    SELECT DISTINCT lower(name) AS n, postal_code AS z, lower(trim(address, ' ')) AS a
    FROM business WHERE lower(state) = 'nv'
)
SELECT * FROM p
WHERE NOT EXISTS (
    SELECT 1 FROM b WHERE b.n = lower(p.restaurant_name) AND b.z = left(p.zip_code, 5)
                      AND b.a = lower(trim(p.address, ' ')))
