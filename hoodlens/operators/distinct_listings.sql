-- Each business once; rows with the same business_id are identical copies.
SELECT DISTINCT business_id, name, address, city, state, postal_code, latitude, longitude,
       stars, review_count, categories
FROM business
