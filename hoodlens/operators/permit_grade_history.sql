-- Validity intervals of each permit's unchanged grade, demerits and inspection date.
WITH day_index AS (
    SELECT ds, row_number() OVER (ORDER BY ds) AS day_no FROM (SELECT DISTINCT ds FROM inspection)
),
rows_ AS (
    SELECT DISTINCT permit_number, ds, current_grade, current_demerits, date_current FROM inspection
),
indexed AS (SELECT r.*, d.day_no FROM rows_ r JOIN day_index d USING (ds)),
flagged AS (
    SELECT *, CASE WHEN lag(day_no) OVER w = day_no - 1
                    AND lag(current_grade) OVER w IS NOT DISTINCT FROM current_grade
                    AND lag(current_demerits) OVER w IS NOT DISTINCT FROM current_demerits
                    AND lag(date_current) OVER w IS NOT DISTINCT FROM date_current
               THEN 0 ELSE 1 END AS new_run
    FROM indexed
    WINDOW w AS (PARTITION BY permit_number ORDER BY day_no)
),
runs AS (
    SELECT *, sum(new_run) OVER (PARTITION BY permit_number ORDER BY day_no
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM flagged
)
SELECT permit_number, min(ds) AS valid_from, max(ds) AS valid_to,
       min(current_grade) AS current_grade, min(current_demerits) AS current_demerits,
       min(date_current) AS date_current, max(ds) = (SELECT max(ds) FROM inspection) AS is_current
FROM runs
GROUP BY permit_number, run
