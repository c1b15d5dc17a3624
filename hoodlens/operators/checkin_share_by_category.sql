-- Each cleaned category label's share of its neighbourhood's valid check-ins.
WITH tokens AS (
    SELECT business_id, unnest(regexp_split_to_array(date, ',\s*')) AS token
    FROM checkin
),
times AS (
    SELECT business_id, token, CASE WHEN regexp_full_match(token, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime(token, '%Y-%m-%d %H:%M:%S') END AS checkin_time
    FROM tokens
),
visits AS (
    SELECT business_id, count(*) AS times FROM times
    WHERE checkin_time IS NOT NULL GROUP BY business_id
),
listings AS (
    SELECT DISTINCT business_id, lower(city) AS city, lower(state) AS state,
           lower(postal_code) AS postal_code, categories
    FROM business
),
joined AS (SELECT l.*, v.times FROM listings l JOIN visits v USING (business_id)),
totals AS (
    SELECT city, state, postal_code, sum(times) AS area_checkins FROM joined
    GROUP BY city, state, postal_code
),
per_label AS (
    SELECT city, state, postal_code, category, sum(times) AS checkins
    FROM (SELECT city, state, postal_code, times, unnest(list_distinct(list_filter(list_transform(string_split(categories, ','), lambda x: lower(trim(x, ' ' || chr(9) || chr(10) || chr(13)))), lambda x: x <> ''))) AS category FROM joined)
    GROUP BY city, state, postal_code, category
)
SELECT p.city, p.state, p.postal_code, p.category, CAST(p.checkins AS BIGINT) AS checkins,
       p.checkins / t.area_checkins AS share
FROM per_label p JOIN totals t
  ON p.city IS NOT DISTINCT FROM t.city AND p.state IS NOT DISTINCT FROM t.state
 AND p.postal_code IS NOT DISTINCT FROM t.postal_code
