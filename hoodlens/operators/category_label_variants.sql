-- Per trimmed, lower-cased label: distinct raw spellings and distinct businesses.
WITH tokens AS (
    SELECT business_id, unnest(string_split(categories, ',')) AS token FROM business
),
labelled AS (
    SELECT business_id, token, lower(trim(token, ' ' || chr(9) || chr(10) || chr(13))) AS label FROM tokens
)
SELECT label, count(DISTINCT token) AS variants, count(DISTINCT business_id) AS businesses
FROM labelled
WHERE label <> ''
GROUP BY label
