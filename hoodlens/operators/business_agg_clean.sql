-- Reviews and ratings per location and cleaned label: trimmed, lower-cased, empty dropped, once per row.
WITH pairs AS (
    SELECT lower(city) AS city, label AS categories, lower(state) AS state,
           postal_code, longitude, latitude, business_id, review_count, stars
    FROM (SELECT *, unnest(list_distinct(list_filter(list_transform(string_split(categories, ','), lambda x: lower(trim(x, ' ' || chr(9) || chr(10) || chr(13)))), lambda x: x <> ''))) AS label FROM business)
)
SELECT city, categories, state, postal_code, longitude, latitude,
       avg(review_count) AS "AverageReview",
       avg(stars) AS "AverageStars",
       CAST(sum(review_count) AS BIGINT) AS "TotalReview",
       count(DISTINCT business_id) AS "BusinessCount"
FROM pairs
GROUP BY city, categories, state, postal_code, longitude, latitude
