-- Distinct permits per snapshot day and normalised grade.
SELECT ds, upper(trim(current_grade, ' ')) AS grade, count(DISTINCT permit_number) AS permits
FROM inspection
GROUP BY ALL
