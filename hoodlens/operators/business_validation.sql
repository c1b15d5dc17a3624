-- Rows breaking each listing format rule.
SELECT 'repeated_row' AS rule, count(*) - count(DISTINCT business_id) AS violations FROM business
UNION ALL
SELECT 'state_format', count(*) FILTER (WHERE state IS NULL OR NOT regexp_full_match(state, '[A-Z]{2}')) FROM business
UNION ALL
SELECT 'postal_code_format', count(*) FILTER (WHERE postal_code IS NULL OR NOT regexp_full_match(postal_code, '[0-9]{5}|[0-9]{5}-[0-9]{4}|[A-Za-z][0-9][A-Za-z] [0-9][A-Za-z][0-9]')) FROM business
UNION ALL
SELECT 'coordinates_missing', count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) FROM business
UNION ALL
SELECT 'coordinates_zero', count(*) FILTER (WHERE latitude = 0 AND longitude = 0) FROM business
UNION ALL
SELECT 'stars_range', count(*) FILTER (WHERE stars IS NULL OR stars NOT IN (1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) FROM business
UNION ALL
SELECT 'review_count_missing', count(*) FILTER (WHERE review_count IS NULL OR review_count < 0) FROM business
UNION ALL
SELECT 'categories_missing', count(*) FILTER (WHERE categories IS NULL OR trim(categories, ' ' || chr(9) || chr(10) || chr(13)) = '') FROM business
