-- Non-empty visit tokens that are not valid times.
WITH tokens AS (
    SELECT business_id, unnest(regexp_split_to_array(date, ',\s*')) AS token
    FROM checkin
),
times AS (
    SELECT business_id, token, CASE WHEN regexp_full_match(token, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime(token, '%Y-%m-%d %H:%M:%S') END AS checkin_time
    FROM tokens
)
SELECT business_id, token FROM times WHERE token <> '' AND checkin_time IS NULL
