-- Per visit: the previous visit of the same business and the gap in seconds.
WITH tokens AS (
    SELECT business_id, unnest(regexp_split_to_array(date, ',\s*')) AS token
    FROM checkin
),
times AS (
    SELECT business_id, token, CASE WHEN regexp_full_match(token, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime(token, '%Y-%m-%d %H:%M:%S') END AS checkin_time
    FROM tokens
)
SELECT business_id, checkin_time,
       lag(checkin_time) OVER w AS previous_time,
       date_diff('second', lag(checkin_time) OVER w, checkin_time) AS gap_seconds
FROM times
WHERE checkin_time IS NOT NULL
WINDOW w AS (PARTITION BY business_id ORDER BY checkin_time)
