-- The five labels with most businesses per trimmed, lower-cased city and state.
WITH labelled AS (
    SELECT business_id, lower(trim(city, ' ' || chr(9) || chr(10) || chr(13))) AS city, lower(trim(state, ' ' || chr(9) || chr(10) || chr(13))) AS state,
           unnest(list_distinct(list_filter(list_transform(string_split(categories, ','), lambda x: lower(trim(x, ' ' || chr(9) || chr(10) || chr(13)))), lambda x: x <> ''))) AS category
    FROM business
),
counted AS (
    SELECT city, state, category, count(DISTINCT business_id) AS businesses
    FROM labelled
    GROUP BY city, state, category
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY city, state
                                 ORDER BY businesses DESC, category ASC) AS rnk
    FROM counted
)
SELECT city, state, CAST(rnk AS INTEGER) AS rank, category, businesses
FROM ranked
WHERE rnk <= 5
