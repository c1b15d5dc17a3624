-- Per business: visits, first and last visit, gap count, gap seconds and mean gap hours.
WITH tokens AS (
    SELECT business_id, unnest(regexp_split_to_array(date, ',\s*')) AS token
    FROM checkin
),
times AS (
    SELECT business_id, token, CASE WHEN regexp_full_match(token, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime(token, '%Y-%m-%d %H:%M:%S') END AS checkin_time
    FROM tokens
)
SELECT business_id, count(*) AS checkins,
       min(checkin_time) AS first_checkin, max(checkin_time) AS last_checkin,
       count(*) - 1 AS gap_count,
       date_diff('second', min(checkin_time), max(checkin_time)) AS gap_seconds,
       CASE WHEN count(*) > 1
            THEN date_diff('second', min(checkin_time), max(checkin_time)) / (count(*) - 1) / 3600
       END AS avg_gap_hours
FROM times
WHERE checkin_time IS NOT NULL
GROUP BY business_id
