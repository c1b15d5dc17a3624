-- New and changed businesses of the landed feed's latest line per business.
WITH parsed AS (
    SELECT line_no, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j FROM business_feed
),
landed AS (
    SELECT line_no, CASE WHEN json_type(j, '$.business_id') = 'VARCHAR' THEN json_extract_string(j, '$.business_id') END AS business_id, CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name, CASE WHEN json_type(j, '$.address') = 'VARCHAR' THEN json_extract_string(j, '$.address') END AS address,
           CASE WHEN json_type(j, '$.city') = 'VARCHAR' THEN json_extract_string(j, '$.city') END AS city, CASE WHEN json_type(j, '$.state') = 'VARCHAR' THEN json_extract_string(j, '$.state') END AS state, CASE WHEN json_type(j, '$.postal_code') = 'VARCHAR' THEN json_extract_string(j, '$.postal_code') END AS postal_code,
           CASE WHEN json_type(j, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.latitude') AS DOUBLE) END AS latitude, CASE WHEN json_type(j, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.longitude') AS DOUBLE) END AS longitude, CASE WHEN json_type(j, '$.stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.stars') AS DOUBLE) END AS stars,
           CASE WHEN json_type(j, '$.review_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.review_count') AS BIGINT)
            WHEN json_type(j, '$.review_count') = 'DOUBLE'
             AND CAST(json_extract(j, '$.review_count') AS DOUBLE) = floor(CAST(json_extract(j, '$.review_count') AS DOUBLE))
            THEN TRY_CAST(CAST(json_extract(j, '$.review_count') AS DOUBLE) AS BIGINT) END AS review_count,
           CASE WHEN json_type(j, '$.categories') = 'VARCHAR' THEN json_extract_string(j, '$.categories') END AS categories
    FROM parsed
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.business_id') = 'VARCHAR'
),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) AS rn
                   FROM landed) WHERE rn = 1
),
listing AS (SELECT DISTINCT * FROM business),
compared AS (
    SELECT f.business_id, b.business_id IS NULL AS is_new,
           list_filter([CASE WHEN f.name IS DISTINCT FROM b.name THEN 'name' END, CASE WHEN f.address IS DISTINCT FROM b.address THEN 'address' END, CASE WHEN f.city IS DISTINCT FROM b.city THEN 'city' END, CASE WHEN f.state IS DISTINCT FROM b.state THEN 'state' END, CASE WHEN f.postal_code IS DISTINCT FROM b.postal_code THEN 'postal_code' END, CASE WHEN f.latitude IS DISTINCT FROM b.latitude THEN 'latitude' END, CASE WHEN f.longitude IS DISTINCT FROM b.longitude THEN 'longitude' END, CASE WHEN f.stars IS DISTINCT FROM b.stars THEN 'stars' END, CASE WHEN f.review_count IS DISTINCT FROM b.review_count THEN 'review_count' END, CASE WHEN f.categories IS DISTINCT FROM b.categories THEN 'categories' END], lambda x: x IS NOT NULL) AS diffs
    FROM latest f LEFT JOIN listing b ON f.business_id = b.business_id
)
SELECT business_id,
       CASE WHEN is_new THEN 'new' ELSE 'changed' END AS change,
       CASE WHEN is_new THEN CAST([] AS VARCHAR[]) ELSE diffs END AS changed_fields
FROM compared
WHERE is_new OR len(diffs) > 0
