-- Businesses and mean stars per neighbourhood and cleaned category label.
WITH listings AS (
    SELECT DISTINCT business_id, lower(city) AS city, lower(state) AS state,
           lower(postal_code) AS postal_code, stars, categories
    FROM business
),
labelled AS (
    SELECT business_id, city, state, postal_code, stars, unnest(list_distinct(list_filter(list_transform(string_split(categories, ','), lambda x: lower(trim(x, ' ' || chr(9) || chr(10) || chr(13)))), lambda x: x <> ''))) AS category FROM listings
)
SELECT city, state, postal_code, category, count(*) AS businesses, avg(stars) AS avg_stars
FROM labelled
GROUP BY city, state, postal_code, category
