-- One row per business row and category token, token exactly as split on a bare comma.
SELECT business_id, unnest(string_split(categories, ',')) AS category
FROM business
