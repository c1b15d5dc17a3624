-- Businesses holding at least one percent of all valid check-in times (exact counts).
WITH tokens AS (
    SELECT business_id, unnest(regexp_split_to_array(date, ',\s*')) AS token
    FROM checkin
),
times AS (
    SELECT business_id, token, CASE WHEN regexp_full_match(token, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime(token, '%Y-%m-%d %H:%M:%S') END AS checkin_time
    FROM tokens
),
counts AS (
    SELECT business_id, count(*) AS checkins FROM times
    WHERE checkin_time IS NOT NULL GROUP BY business_id
)
SELECT business_id, checkins FROM counts
WHERE checkins * 100 >= (SELECT sum(checkins) FROM counts)
