-- Matched businesses, matched permits and mean demerits per label over strict graded pairs.
WITH strict_pairs AS (
    SELECT b.business_id, b.city, b.state, b.postal_code, b.stars, b.categories, p.permit_number,
           CASE WHEN regexp_full_match(p.current_demerits, '[+-]?[0-9]+') THEN TRY_CAST(p.current_demerits AS INTEGER) END AS demerits
    FROM (SELECT * FROM business WHERE lower(state) = 'nv') b
    JOIN (SELECT * FROM inspection WHERE ds = (SELECT max(ds) FROM inspection) AND current_grade IS NOT NULL) p
      ON lower(b.name) = lower(p.restaurant_name) AND b.postal_code = left(p.zip_code, 5)
    AND lower(trim(b.address, ' ')) = lower(trim(p.address, ' '))
),
labelled AS (
    SELECT business_id, permit_number, demerits, unnest(list_distinct(list_filter(list_transform(string_split(categories, ','), lambda x: lower(trim(x, ' ' || chr(9) || chr(10) || chr(13)))), lambda x: x <> ''))) AS category FROM strict_pairs
),
permits AS (
    SELECT category, count(*) AS matched_permits, avg(demerits) AS avg_demerits
    FROM (SELECT DISTINCT category, permit_number, demerits FROM labelled)
    GROUP BY category
),
businesses AS (
    SELECT category, count(DISTINCT business_id) AS matched_businesses FROM labelled GROUP BY category
)
SELECT category, matched_businesses, matched_permits, avg_demerits
FROM businesses JOIN permits USING (category)
