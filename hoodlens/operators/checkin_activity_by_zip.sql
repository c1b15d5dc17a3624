-- Active listed businesses, check-ins and time range per neighbourhood.
WITH tokens AS (
    SELECT business_id, unnest(regexp_split_to_array(date, ',\s*')) AS token
    FROM checkin
),
times AS (
    SELECT business_id, token, CASE WHEN regexp_full_match(token, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime(token, '%Y-%m-%d %H:%M:%S') END AS checkin_time
    FROM tokens
),
nb AS (
    SELECT DISTINCT business_id, lower(city) AS city, lower(state) AS state,
           lower(postal_code) AS postal_code
    FROM business
)
SELECT nb.city, nb.state, nb.postal_code,
       count(DISTINCT business_id) AS active_businesses, count(*) AS checkins,
       min(checkin_time) AS first_checkin, max(checkin_time) AS last_checkin
FROM times JOIN nb USING (business_id)
WHERE checkin_time IS NOT NULL
GROUP BY ALL
