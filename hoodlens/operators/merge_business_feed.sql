-- The listing with every business of the feed replaced by its latest feed line.
WITH landed AS (
    {land_business_feed}
),
latest AS (SELECT * EXCLUDE (line_no) FROM landed QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1)
SELECT * FROM latest
UNION ALL
SELECT DISTINCT * FROM business WHERE business_id NOT IN (SELECT business_id FROM latest)
