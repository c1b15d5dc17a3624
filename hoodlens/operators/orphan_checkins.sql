-- Check-in business ids without a listing: their rows and valid times.
WITH tokens AS (
    SELECT business_id, unnest(regexp_split_to_array(date, ',\s*')) AS token
    FROM checkin
),
times AS (
    SELECT business_id, token, CASE WHEN regexp_full_match(token, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime(token, '%Y-%m-%d %H:%M:%S') END AS checkin_time
    FROM tokens
),
row_counts AS (SELECT business_id, count(*) AS rows FROM checkin GROUP BY business_id),
valid AS (SELECT business_id, count(checkin_time) AS checkins FROM times GROUP BY business_id)
SELECT r.business_id, r.rows, coalesce(v.checkins, 0) AS checkins
FROM row_counts r LEFT JOIN valid v USING (business_id)
WHERE NOT EXISTS (SELECT 1 FROM business b WHERE b.business_id = r.business_id)
