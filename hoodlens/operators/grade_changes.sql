-- Changes of a permit's normalised grade between consecutive days it appears in.
WITH days AS (
    SELECT DISTINCT permit_number, ds, upper(trim(current_grade, ' ')) AS grade,
           CASE WHEN regexp_full_match(current_demerits, '[+-]?[0-9]+') THEN TRY_CAST(current_demerits AS INTEGER) END AS demerits
    FROM inspection
),
lagged AS (
    SELECT permit_number, ds, lag(ds) OVER w AS previous_ds,
           lag(grade) OVER w AS old_grade, grade AS new_grade,
           lag(demerits) OVER w AS old_demerits, demerits AS new_demerits
    FROM days
    WINDOW w AS (PARTITION BY permit_number ORDER BY ds)
)
SELECT * FROM lagged
WHERE previous_ds IS NOT NULL AND old_grade IS DISTINCT FROM new_grade
