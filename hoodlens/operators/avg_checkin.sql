-- Mean gap per neighbourhood with each business weighted by its category tokens, divided by 150.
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
weights AS (
    SELECT business_id, lower(city) AS city, lower(state) AS state,
           lower(postal_code) AS postal_code, len(string_split(categories, ',')) AS k
    FROM business
    WHERE categories IS NOT NULL
)
SELECT city, state, postal_code,
       CASE WHEN sum(k * n) = 0 THEN NULL ELSE sum(k * s) / sum(k * n) / 150 END AS avg_hour
FROM weights JOIN per_business USING (business_id)
GROUP BY city, state, postal_code
