-- Current ratings of films with more than 100 raters and users with more than 30 ratings (full matrix),
-- then users with more than 30 ratings among kept films; centred and z-scored within user.
WITH cur AS (
-- @include current_ratings
), fk AS (
    SELECT film_id FROM cur GROUP BY film_id HAVING count(*) > 100
), uk AS (
    SELECT user_id FROM cur GROUP BY user_id HAVING count(*) > 30
), kept AS (
    SELECT * FROM cur WHERE film_id IN (SELECT film_id FROM fk) AND user_id IN (SELECT user_id FROM uk)
), again AS (
    SELECT * FROM kept WHERE user_id IN (SELECT user_id FROM kept GROUP BY user_id HAVING count(*) > 30)
), st AS (
    SELECT user_id, avg(rating) AS mu, stddev_samp(rating) AS sd FROM again GROUP BY user_id
)
SELECT a.user_id, a.film_id, a.rating, a.rating - st.mu AS centred,
       CASE WHEN st.sd > 0 THEN (a.rating - st.mu) / st.sd END AS z
FROM again a JOIN st ON a.user_id = st.user_id
