-- Distinct permits per five-digit ZIP and normalised grade in the latest snapshot.
SELECT nullif(left(trim(zip_code, ' '), 5), '') AS zip5, upper(trim(current_grade, ' ')) AS grade,
       count(DISTINCT permit_number) AS permits
FROM inspection
WHERE ds = (SELECT max(ds) FROM inspection)
GROUP BY ALL
