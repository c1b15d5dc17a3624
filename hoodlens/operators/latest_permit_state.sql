-- Each permit's row from the latest day it appears in, with first and last day seen.
WITH days AS (SELECT DISTINCT * FROM inspection),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY permit_number ORDER BY ds DESC) AS rn,
           min(ds) OVER (PARTITION BY permit_number) AS first_seen,
           max(ds) OVER (PARTITION BY permit_number) AS last_seen
    FROM days
)
SELECT permit_number, facility_id, PE, restaurant_name, location_name, search_text, address, latitude, longitude, city_id, city_name, zip_code, nciaa, plan_review, record_status, current_grade, current_demerits, date_current, previous_grade, date_previous, first_seen, last_seen FROM ranked WHERE rn = 1
