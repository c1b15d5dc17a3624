-- Violations of the declared inspection constraints per snapshot day and rule.
SELECT ds, 'not_null' AS rule, 'permit_number' AS column_name, count(*) FILTER (WHERE permit_number IS NULL) AS violations FROM inspection GROUP BY ds
UNION ALL
SELECT ds, 'not_null' AS rule, 'facility_id' AS column_name, count(*) FILTER (WHERE facility_id IS NULL) AS violations FROM inspection GROUP BY ds
UNION ALL
SELECT ds, 'not_null' AS rule, 'PE' AS column_name, count(*) FILTER (WHERE PE IS NULL) AS violations FROM inspection GROUP BY ds
UNION ALL
SELECT ds, 'not_null' AS rule, 'search_text' AS column_name, count(*) FILTER (WHERE search_text IS NULL) AS violations FROM inspection GROUP BY ds
UNION ALL
SELECT ds, 'not_null' AS rule, 'city_name' AS column_name, count(*) FILTER (WHERE city_name IS NULL) AS violations FROM inspection GROUP BY ds
UNION ALL
SELECT ds, 'max_length' AS rule, 'permit_number' AS column_name, count(*) FILTER (WHERE length(permit_number) > 9) AS violations FROM inspection GROUP BY ds
UNION ALL
SELECT ds, 'max_length' AS rule, 'facility_id' AS column_name, count(*) FILTER (WHERE length(facility_id) > 9) AS violations FROM inspection GROUP BY ds
UNION ALL
SELECT ds, 'max_length' AS rule, 'restaurant_name' AS column_name, count(*) FILTER (WHERE length(restaurant_name) > 75) AS violations FROM inspection GROUP BY ds
UNION ALL
SELECT ds, 'max_length' AS rule, 'location_name' AS column_name, count(*) FILTER (WHERE length(location_name) > 50) AS violations FROM inspection GROUP BY ds
UNION ALL
SELECT ds, 'max_length' AS rule, 'search_text' AS column_name, count(*) FILTER (WHERE length(search_text) > 300) AS violations FROM inspection GROUP BY ds
UNION ALL
SELECT ds, 'max_length' AS rule, 'address' AS column_name, count(*) FILTER (WHERE length(address) > 35) AS violations FROM inspection GROUP BY ds
UNION ALL
SELECT ds, 'max_length' AS rule, 'city_name' AS column_name, count(*) FILTER (WHERE length(city_name) > 35) AS violations FROM inspection GROUP BY ds
UNION ALL
SELECT ds, 'max_length' AS rule, 'zip_code' AS column_name, count(*) FILTER (WHERE length(zip_code) > 10) AS violations FROM inspection GROUP BY ds
UNION ALL
SELECT ds, 'max_length' AS rule, 'nciaa' AS column_name, count(*) FILTER (WHERE length(nciaa) > 1) AS violations FROM inspection GROUP BY ds
UNION ALL
SELECT ds, 'max_length' AS rule, 'plan_review' AS column_name, count(*) FILTER (WHERE length(plan_review) > 4) AS violations FROM inspection GROUP BY ds
UNION ALL
SELECT ds, 'max_length' AS rule, 'record_status' AS column_name, count(*) FILTER (WHERE length(record_status) > 2) AS violations FROM inspection GROUP BY ds
UNION ALL
SELECT ds, 'max_length' AS rule, 'current_grade' AS column_name, count(*) FILTER (WHERE length(current_grade) > 2) AS violations FROM inspection GROUP BY ds
UNION ALL
SELECT ds, 'max_length' AS rule, 'previous_grade' AS column_name, count(*) FILTER (WHERE length(previous_grade) > 1) AS violations FROM inspection GROUP BY ds
UNION ALL
SELECT ds, 'type' AS rule, 'PE' AS column_name, count(*) FILTER (WHERE PE IS NOT NULL AND (CASE WHEN regexp_full_match(PE, '[+-]?[0-9]+') THEN TRY_CAST(PE AS INTEGER) END) IS NULL) AS violations FROM inspection GROUP BY ds
UNION ALL
SELECT ds, 'type' AS rule, 'city_id' AS column_name, count(*) FILTER (WHERE city_id IS NOT NULL AND (CASE WHEN regexp_full_match(city_id, '[+-]?[0-9]+') THEN TRY_CAST(city_id AS INTEGER) END) IS NULL) AS violations FROM inspection GROUP BY ds
UNION ALL
SELECT ds, 'type' AS rule, 'current_demerits' AS column_name, count(*) FILTER (WHERE current_demerits IS NOT NULL AND (CASE WHEN regexp_full_match(current_demerits, '[+-]?[0-9]+') THEN TRY_CAST(current_demerits AS INTEGER) END) IS NULL) AS violations FROM inspection GROUP BY ds
UNION ALL
SELECT ds, 'type' AS rule, 'latitude' AS column_name, count(*) FILTER (WHERE latitude IS NOT NULL AND NOT regexp_full_match(latitude, '[+-]?([0-9]{1,4}(\.[0-9]{0,8})?|\.[0-9]{1,8})')) AS violations FROM inspection GROUP BY ds
UNION ALL
SELECT ds, 'type' AS rule, 'longitude' AS column_name, count(*) FILTER (WHERE longitude IS NOT NULL AND NOT regexp_full_match(longitude, '[+-]?([0-9]{1,4}(\.[0-9]{0,8})?|\.[0-9]{1,8})')) AS violations FROM inspection GROUP BY ds
UNION ALL
SELECT ds, 'type' AS rule, 'date_current' AS column_name, count(*) FILTER (WHERE date_current IS NOT NULL AND (CASE WHEN regexp_full_match(date_current, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime(date_current, '%Y-%m-%d %H:%M:%S') END) IS NULL) AS violations FROM inspection GROUP BY ds
UNION ALL
SELECT ds, 'type' AS rule, 'date_previous' AS column_name, count(*) FILTER (WHERE date_previous IS NOT NULL AND (CASE WHEN regexp_full_match(date_previous, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime(date_previous, '%Y-%m-%d %H:%M:%S') END) IS NULL) AS violations FROM inspection GROUP BY ds
UNION ALL
SELECT ds, 'primary_key', 'permit_number', sum(n - 1)
FROM (SELECT ds, permit_number, count(*) AS n FROM inspection GROUP BY ds, permit_number)
GROUP BY ds
