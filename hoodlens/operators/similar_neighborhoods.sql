-- The three Nevada postal codes with the most similar mix of category labels, per area.
WITH labels AS (
    SELECT DISTINCT business_id, lower(trim(state, ' ')) AS state,
           left(lower(trim(postal_code, ' ')), 5) AS postal_code,
           lower(trim(unnest(string_split(categories, ',')), ' ' || chr(9) || chr(10) || chr(13))) AS label
    FROM business
),
mix AS (
    SELECT state, postal_code, label, count(*)::DOUBLE AS n
    FROM labels
    WHERE state <> '' AND postal_code <> '' AND label <> ''
    GROUP BY ALL
),
lengths AS (SELECT state, postal_code, sum(n * n) AS square FROM mix GROUP BY ALL),
pairs AS (
    SELECT a.state, a.postal_code, b.postal_code AS similar_postal_code, sum(a.n * b.n) AS product
    FROM mix a JOIN mix b USING (label)
    WHERE b.state = 'nv' AND (a.state, a.postal_code) <> (b.state, b.postal_code)
    GROUP BY ALL
),
ranked AS (
    SELECT p.state, p.postal_code, similar_postal_code, round(product / sqrt(x.square * y.square), 6) AS similarity
    FROM pairs p
    JOIN lengths x ON x.state = p.state AND x.postal_code = p.postal_code
    JOIN lengths y ON y.state = 'nv' AND y.postal_code = p.similar_postal_code
)
SELECT state, postal_code,
       row_number() OVER (PARTITION BY state, postal_code ORDER BY similarity DESC, similar_postal_code)::INTEGER AS rank,
       similar_postal_code, similarity
FROM ranked
QUALIFY rank <= 3
