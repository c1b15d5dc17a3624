-- Permits added, removed or changed between the two latest snapshot days.
WITH days AS (SELECT DISTINCT ds FROM inspection ORDER BY ds DESC LIMIT 2),
o AS (SELECT DISTINCT permit_number, facility_id, PE, restaurant_name, location_name, search_text, address, latitude, longitude, city_id, city_name, zip_code, nciaa, plan_review, record_status, current_grade, current_demerits, date_current, previous_grade, date_previous FROM inspection WHERE ds = (SELECT min(ds) FROM days)),
n AS (SELECT DISTINCT permit_number, facility_id, PE, restaurant_name, location_name, search_text, address, latitude, longitude, city_id, city_name, zip_code, nciaa, plan_review, record_status, current_grade, current_demerits, date_current, previous_grade, date_previous FROM inspection WHERE ds = (SELECT max(ds) FROM days))
SELECT coalesce(o.permit_number, n.permit_number) AS permit_number,
       CASE WHEN o.permit_number IS NULL THEN 'added'
            WHEN n.permit_number IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM o FULL OUTER JOIN n ON o.permit_number = n.permit_number
WHERE o.permit_number IS NULL OR n.permit_number IS NULL
   OR (o.facility_id IS DISTINCT FROM n.facility_id
        OR o.PE IS DISTINCT FROM n.PE
        OR o.restaurant_name IS DISTINCT FROM n.restaurant_name
        OR o.location_name IS DISTINCT FROM n.location_name
        OR o.search_text IS DISTINCT FROM n.search_text
        OR o.address IS DISTINCT FROM n.address
        OR o.latitude IS DISTINCT FROM n.latitude
        OR o.longitude IS DISTINCT FROM n.longitude
        OR o.city_id IS DISTINCT FROM n.city_id
        OR o.city_name IS DISTINCT FROM n.city_name
        OR o.zip_code IS DISTINCT FROM n.zip_code
        OR o.nciaa IS DISTINCT FROM n.nciaa
        OR o.plan_review IS DISTINCT FROM n.plan_review
        OR o.record_status IS DISTINCT FROM n.record_status
        OR o.current_grade IS DISTINCT FROM n.current_grade
        OR o.current_demerits IS DISTINCT FROM n.current_demerits
        OR o.date_current IS DISTINCT FROM n.date_current
        OR o.previous_grade IS DISTINCT FROM n.previous_grade
        OR o.date_previous IS DISTINCT FROM n.date_previous)
