-- Businesses, review total and review-weighted mean stars per neighbourhood.
WITH listings AS (
    SELECT DISTINCT business_id, lower(city) AS city, lower(state) AS state,
           lower(postal_code) AS postal_code, stars, review_count
    FROM business
)
SELECT city, state, postal_code,
       count(*) AS businesses,
       CAST(coalesce(sum(review_count), 0) AS BIGINT) AS reviews,
       CASE WHEN coalesce(sum(review_count) FILTER (WHERE stars IS NOT NULL), 0) = 0 THEN NULL
            ELSE sum(stars * review_count) / sum(review_count) FILTER (WHERE stars IS NOT NULL)
       END AS weighted_stars
FROM listings
GROUP BY city, state, postal_code
