-- The latest day's permits without those that break a declared constraint, in declared types.
WITH kept AS (
    SELECT permit_number FROM inspection
    WHERE ds = (SELECT max(ds) FROM inspection)
      AND facility_id IS NOT NULL AND PE IS NOT NULL AND search_text IS NOT NULL AND city_name IS NOT NULL
      AND greatest(length(permit_number), length(facility_id)) <= 9
      AND coalesce(length(restaurant_name), 0) <= 75 AND coalesce(length(location_name), 0) <= 50
      AND length(search_text) <= 300 AND coalesce(length(address), 0) <= 35 AND length(city_name) <= 35
      AND coalesce(length(zip_code), 0) <= 10 AND coalesce(length(nciaa), 0) <= 1 AND coalesce(length(plan_review), 0) <= 4
      AND coalesce(length(record_status), 0) <= 2 AND coalesce(length(current_grade), 0) <= 2 AND coalesce(length(previous_grade), 0) <= 1
      AND list_bool_and([x IS NULL OR (regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL) FOR x IN [PE, city_id, current_demerits]])
      AND list_bool_and([x IS NULL OR regexp_full_match(x, '[+-]?([0-9]{1,4}(\.[0-9]{0,8})?|\.[0-9]{1,8})') FOR x IN [latitude, longitude]])
      AND list_bool_and([x IS NULL OR (regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') AND try_strptime(x, '%Y-%m-%d %H:%M:%S') IS NOT NULL) FOR x IN [date_current, date_previous]])
)
SELECT DISTINCT * FROM ({health_grade_conformed}) WHERE permit_number IN (SELECT permit_number FROM kept)
