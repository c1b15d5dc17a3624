-- Each permit's grade, demerits and inspection date from the latest day it appears in.
WITH days AS (SELECT DISTINCT permit_number, ds, current_grade, current_demerits, date_current FROM inspection),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY permit_number ORDER BY ds DESC) AS rn FROM days
)
SELECT permit_number, ds, current_grade, current_demerits, date_current FROM ranked WHERE rn = 1
