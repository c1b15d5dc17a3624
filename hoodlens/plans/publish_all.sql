-- Rows of each of the four nightly outputs for the latest snapshot day.
SELECT 'business_agg' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
    WITH pairs AS (
        SELECT lower(city) AS city, lower(token) AS categories, lower(state) AS state,
               postal_code, longitude, latitude, business_id, review_count, stars
        FROM (SELECT *, unnest(string_split(categories, ',')) AS token FROM business)
    )
    SELECT city, categories, state, postal_code, longitude, latitude,
           avg(review_count) AS "AverageReview",
           avg(stars) AS "AverageStars",
           CAST(sum(review_count) AS BIGINT) AS "TotalReview",
           count(DISTINCT business_id) AS "BusinessCount"
    FROM pairs
    GROUP BY city, categories, state, postal_code, longitude, latitude
)
UNION ALL
SELECT 'avg_checkin' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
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
)
UNION ALL
SELECT 'health_grade' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT permit_number, facility_id, PE, restaurant_name, location_name, search_text, address, latitude, longitude, city_id, city_name, zip_code, nciaa, plan_review, record_status, current_grade, current_demerits, date_current, previous_grade, date_previous
    FROM inspection
    WHERE ds = (SELECT max(ds) FROM inspection)
)
UNION ALL
SELECT 'grade_review' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
    WITH b AS (SELECT * FROM business WHERE lower(state) = 'nv'),
    p AS (SELECT * FROM inspection WHERE ds = (SELECT max(ds) FROM inspection) AND current_grade IS NOT NULL)
    SELECT lower(b.city) AS city, lower(b.state) AS state, lower(b.name) AS name,
           lower(b.postal_code) AS postal_code, b.longitude, b.latitude, b.stars, b.review_count,
           b.address, p.current_grade, CASE WHEN regexp_full_match(p.current_demerits, '[+-]?[0-9]+') THEN TRY_CAST(p.current_demerits AS INTEGER) END AS current_demerits
    FROM b JOIN p ON lower(b.name) = lower(p.restaurant_name) AND b.postal_code = p.zip_code
)
