-- Mean hours between consecutive check-ins per neighbourhood, each business once.
WITH tokens AS (
    SELECT business_id, unnest(regexp_split_to_array(date, ',\s*')) AS token
    FROM checkin
),
times AS (
    SELECT business_id, token, CASE WHEN regexp_full_match(token, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime(token, '%Y-%m-%d %H:%M:%S') END AS checkin_time
    FROM tokens
),
per_business AS (
    SELECT business_id, greatest(count(checkin_time) - 1, 0) AS n,
           coalesce(date_diff('second', min(checkin_time), max(checkin_time)), 0) AS s
    FROM times
    GROUP BY business_id
),
nb AS (
    SELECT DISTINCT business_id, lower(city) AS city, lower(state) AS state,
           lower(postal_code) AS postal_code
    FROM business
)
SELECT city, state, postal_code,
       CASE WHEN sum(n) = 0 THEN NULL ELSE sum(s) / sum(n) / 3600 END AS avg_hour
FROM nb JOIN per_business USING (business_id)
GROUP BY city, state, postal_code
