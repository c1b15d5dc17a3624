-- The three best-rated businesses per trimmed postal code.
WITH listings AS (
    SELECT DISTINCT business_id, trim(postal_code, ' ') AS postal_code, name, stars, review_count
    FROM business
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY postal_code
                                 ORDER BY stars DESC, review_count DESC NULLS LAST,
                                          business_id ASC) AS rnk
    FROM listings
    WHERE postal_code IS NOT NULL AND postal_code <> '' AND stars IS NOT NULL
)
SELECT postal_code, CAST(rnk AS INTEGER) AS rank, business_id, name, stars, review_count
FROM ranked
WHERE rnk <= 3
