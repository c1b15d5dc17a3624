-- Nevada restaurants with no permit of the latest day matching strictly.
WITH r AS (
    SELECT DISTINCT business_id, name, address, postal_code
    FROM business
    WHERE lower(state) = 'nv' AND list_contains(list_distinct(list_filter(list_transform(string_split(categories, ','), lambda x: lower(trim(x, ' ' || chr(9) || chr(10) || chr(13)))), lambda x: x <> '')), 'restaurants')
),
p AS (
    SELECT DISTINCT lower(restaurant_name) AS n, left(zip_code, 5) AS z,
           lower(trim(address, ' ')) AS a
    FROM inspection WHERE ds = (SELECT max(ds) FROM inspection)
)
SELECT * FROM r
WHERE NOT EXISTS (
    SELECT 1 FROM p WHERE p.n = lower(r.name) AND p.z = r.postal_code
                      AND p.a = lower(trim(r.address, ' ')))
