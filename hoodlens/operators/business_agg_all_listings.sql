-- As business_agg, but a business without categories forms a group whose category is NULL.
WITH pairs AS (
    SELECT lower(city) AS city, lower(token) AS categories, lower(state) AS state,
           postal_code, longitude, latitude, business_id, review_count, stars
    FROM (SELECT *, unnest(coalesce(string_split(categories, ','), [NULL])) AS token FROM business)
)
SELECT city, categories, state, postal_code, longitude, latitude,
       avg(review_count) AS "AverageReview",
       avg(stars) AS "AverageStars",
       CAST(sum(review_count) AS BIGINT) AS "TotalReview",
       count(DISTINCT business_id) AS "BusinessCount"
FROM pairs
GROUP BY city, categories, state, postal_code, longitude, latitude
