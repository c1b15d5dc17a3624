-- Inspection rows with declared column types and defaults.
SELECT permit_number,
       facility_id,
       CASE WHEN regexp_full_match(PE, '[+-]?[0-9]+') THEN TRY_CAST(PE AS INTEGER) END AS PE,
       restaurant_name,
       location_name,
       search_text,
       address,
       CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]{1,4}(\.[0-9]{0,8})?|\.[0-9]{1,8})') THEN TRY_CAST(latitude AS DECIMAL(12,8)) END AS latitude,
       CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]{1,4}(\.[0-9]{0,8})?|\.[0-9]{1,8})') THEN TRY_CAST(longitude AS DECIMAL(12,8)) END AS longitude,
       coalesce(CASE WHEN regexp_full_match(city_id, '[+-]?[0-9]+') THEN TRY_CAST(city_id AS INTEGER) END, 0) AS city_id,
       city_name,
       zip_code,
       nciaa,
       plan_review,
       record_status,
       current_grade,
       CASE WHEN regexp_full_match(current_demerits, '[+-]?[0-9]+') THEN TRY_CAST(current_demerits AS INTEGER) END AS current_demerits,
       CASE WHEN regexp_full_match(date_current, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime(date_current, '%Y-%m-%d %H:%M:%S') END AS date_current,
       previous_grade,
       CASE WHEN regexp_full_match(date_previous, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') THEN try_strptime(date_previous, '%Y-%m-%d %H:%M:%S') END AS date_previous,
       ds
FROM inspection
