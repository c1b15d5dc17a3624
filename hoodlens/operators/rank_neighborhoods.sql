-- Neighbourhoods ranked by counting, for each measure, how many others are strictly worse.
WITH listings AS (
    SELECT DISTINCT business_id, lower(city) AS city, lower(state) AS state,
           lower(postal_code) AS postal_code, stars,
           list_transform(string_split(categories, ','), lambda x: lower(trim(x, ' ' || chr(9) || chr(10) || chr(13)))) AS labels
    FROM business
    WHERE lower(state) = 'nv'
),
mix AS (
    SELECT city, state, postal_code, count(*) AS business_count,
           count(*) FILTER (WHERE list_contains(labels, 'restaurants')) AS restaurant_count,
           count(*) FILTER (WHERE list_contains(labels, 'bars')) AS bar_count,
           count(*) FILTER (WHERE len(list_filter(labels, lambda x: suffix(x, 'salons'))) > 0) AS salon_count,
           avg(stars) AS avg_stars
    FROM listings
    GROUP BY city, state, postal_code
),
strict_pairs AS (
    SELECT b.business_id, b.city, b.state, b.postal_code, b.stars, b.categories, p.permit_number,
           CASE WHEN regexp_full_match(p.current_demerits, '[+-]?[0-9]+') THEN TRY_CAST(p.current_demerits AS INTEGER) END AS demerits
    FROM (SELECT * FROM business WHERE lower(state) = 'nv') b
    JOIN (SELECT * FROM inspection WHERE ds = (SELECT max(ds) FROM inspection) AND current_grade IS NOT NULL) p
      ON lower(b.name) = lower(p.restaurant_name) AND b.postal_code = left(p.zip_code, 5)
    AND lower(trim(b.address, ' ')) = lower(trim(p.address, ' '))
),
permits AS (
    SELECT city, state, postal_code, count(*) AS graded_permits, avg(demerits) AS avg_demerits
    FROM (SELECT DISTINCT lower(city) AS city, lower(state) AS state,
                 lower(postal_code) AS postal_code, permit_number, demerits
          FROM strict_pairs)
    GROUP BY city, state, postal_code
),
profile AS (
    SELECT m.*, p.avg_demerits
    FROM mix m LEFT JOIN permits p ON m.city IS NOT DISTINCT FROM p.city AND m.state IS NOT DISTINCT FROM p.state AND m.postal_code IS NOT DISTINCT FROM p.postal_code
),
scores AS (
    SELECT a.city, a.state, a.postal_code,
           (SELECT count(*) FILTER (WHERE b.restaurant_count < a.restaurant_count)
                 + count(*) FILTER (WHERE b.bar_count < a.bar_count)
                 + count(*) FILTER (WHERE b.salon_count < a.salon_count)
                 + count(*) FILTER (WHERE coalesce(b.avg_stars, -1) < coalesce(a.avg_stars, -1))
                 + count(*) FILTER (WHERE coalesce(b.avg_demerits, 1e9) > coalesce(a.avg_demerits, 1e9))
            FROM profile b) AS score
    FROM profile a
)
SELECT city, state, postal_code, score, (1 + (SELECT count(*) FROM scores t WHERE t.score > s.score))::INTEGER AS rank
FROM scores s
