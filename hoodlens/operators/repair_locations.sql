-- Clean locations; missing parts come from the nearest complete business that agrees in the rest.
WITH listings AS (
    SELECT DISTINCT ON (business_id) *,
           coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                    AND NOT (latitude = 0 AND longitude = 0), false) AS usable
    FROM business
),
clean AS (
    SELECT * REPLACE (
        nullif(lower(trim(city, ' ' || chr(9) || chr(10) || chr(13))), '') AS city,
        nullif(lower(trim(state, ' ' || chr(9) || chr(10) || chr(13))), '') AS state,
        nullif(regexp_replace(lower(trim(postal_code, ' ' || chr(9) || chr(10) || chr(13))),
                              '^([0-9]{5})-[0-9]{4}$', '\1'), '') AS postal_code)
    FROM listings
),
donors AS (
    SELECT * FROM clean
    WHERE usable AND city IS NOT NULL AND state IS NOT NULL AND postal_code IS NOT NULL
),
nearest AS (
    SELECT b.business_id, d.city, d.state, d.postal_code
    FROM clean b JOIN donors d
      ON coalesce(b.city = d.city, true) AND coalesce(b.state = d.state, true)
     AND coalesce(b.postal_code = d.postal_code, true)
    WHERE b.usable AND (b.city IS NULL OR b.state IS NULL OR b.postal_code IS NULL)
    QUALIFY row_number() OVER (
        PARTITION BY b.business_id
        ORDER BY round(2 * 6371000 * asin(least(1, sqrt(
                     pow(sin(radians(b.latitude - d.latitude) / 2), 2)
                     + cos(radians(b.latitude)) * cos(radians(d.latitude))
                       * pow(sin(radians(b.longitude - d.longitude) / 2), 2))))), d.business_id) = 1
)
SELECT b.business_id, name, address, coalesce(b.city, n.city) AS city, coalesce(b.state, n.state) AS state,
       coalesce(b.postal_code, n.postal_code) AS postal_code, latitude, longitude, stars, review_count, categories
FROM clean b LEFT JOIN nearest n USING (business_id)
