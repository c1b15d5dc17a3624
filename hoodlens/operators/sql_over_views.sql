-- Nevada's cities by businesses, stars, check-ins and permits, each counted on its own.
WITH listed AS (
    SELECT DISTINCT business_id, lower(trim(city, ' ')) AS city, stars FROM business
    WHERE lower(state) = 'nv' AND trim(city, ' ') <> ''
),
tokens AS (SELECT business_id, unnest(regexp_split_to_array(date, ',\s*')) AS token FROM checkin),
visits AS (
    SELECT business_id FROM tokens
    WHERE regexp_full_match(token, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
      AND try_strptime(token, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
restaurant AS (
    SELECT DISTINCT permit_number, lower(trim(city_name, ' ')) AS city, upper(trim(current_grade, ' ')) AS grade
    FROM inspection WHERE ds = (SELECT max(ds) FROM inspection)
)
SELECT city, count(*) AS businesses, avg(stars) AS avg_stars,
       (SELECT count(*) FROM visits WHERE business_id IN (SELECT business_id FROM listed l WHERE l.city = c.city)) AS checkins,
       (SELECT count(*) FROM restaurant r WHERE r.city = c.city) AS permits,
       (SELECT count(*) FROM restaurant r WHERE r.city = c.city AND grade = 'A') AS a_permits
FROM listed c
GROUP BY city
