-- Per city, the Pearson correlation of stars and demerits over strict graded pairs.
WITH strict_pairs AS (
    SELECT b.business_id, b.city, b.state, b.postal_code, b.stars, b.categories, p.permit_number,
           CASE WHEN regexp_full_match(p.current_demerits, '[+-]?[0-9]+') THEN TRY_CAST(p.current_demerits AS INTEGER) END AS demerits
    FROM (SELECT * FROM business WHERE lower(state) = 'nv') b
    JOIN (SELECT * FROM inspection WHERE ds = (SELECT max(ds) FROM inspection) AND current_grade IS NOT NULL) p
      ON lower(b.name) = lower(p.restaurant_name) AND b.postal_code = left(p.zip_code, 5)
    AND lower(trim(b.address, ' ')) = lower(trim(p.address, ' '))
),
pairs AS (SELECT lower(city) AS city, stars, CAST(demerits AS DOUBLE) AS demerits FROM strict_pairs)
SELECT city, count(*) FILTER (WHERE stars IS NOT NULL AND demerits IS NOT NULL) AS pairs,
       CASE WHEN count(*) FILTER (WHERE stars IS NOT NULL AND demerits IS NOT NULL) >= 2
             AND var_pop(stars) FILTER (WHERE stars IS NOT NULL AND demerits IS NOT NULL) > 0
             AND var_pop(demerits) FILTER (WHERE stars IS NOT NULL AND demerits IS NOT NULL) > 0
            THEN corr(stars, demerits) FILTER (WHERE stars IS NOT NULL AND demerits IS NOT NULL) END AS correlation
FROM pairs
GROUP BY city
