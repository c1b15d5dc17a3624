-- Valid visits of all chunks, where chunks equal in business and text count once.
WITH chunks AS (SELECT DISTINCT business_id, date FROM checkin),
tokens AS (SELECT business_id, unnest(regexp_split_to_array(date, ',\s*')) AS token FROM chunks),
times AS (
    SELECT business_id, CASE WHEN regexp_full_match(token, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime(token, '%Y-%m-%d %H:%M:%S') END AS checkin_time
    FROM tokens
)
SELECT business_id, checkin_time FROM times WHERE checkin_time IS NOT NULL
