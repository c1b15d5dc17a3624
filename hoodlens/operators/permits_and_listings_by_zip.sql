-- Listed businesses and latest-snapshot permits per five-digit ZIP; 0 where one side has none.
SELECT zip, count(DISTINCT business_id) AS businesses, count(DISTINCT permit_number) AS permits
FROM (
    SELECT substr(trim(postal_code), 1, 5) AS zip, business_id, NULL AS permit_number FROM business
    UNION ALL
    SELECT substr(trim(zip_code), 1, 5), NULL, permit_number FROM inspection
    WHERE ds = (SELECT max(ds) FROM inspection)
)
WHERE regexp_full_match(zip, '[0-9]{5}')
GROUP BY zip
