-- The latest snapshot day, export columns unchanged.
SELECT permit_number, facility_id, PE, restaurant_name, location_name, search_text, address, latitude, longitude, city_id, city_name, zip_code, nciaa, plan_review, record_status, current_grade, current_demerits, date_current, previous_grade, date_previous
FROM inspection
WHERE ds = (SELECT max(ds) FROM inspection)
