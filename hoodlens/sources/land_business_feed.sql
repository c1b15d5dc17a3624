-- Feed lines that are JSON objects with a string business_id, typed by declared field kinds.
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
)
SELECT * FROM landed
