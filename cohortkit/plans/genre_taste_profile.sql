-- Per user and genre: ratings, mean rating and mean rating centred by the user's overall mean.
WITH cur AS (
-- @include current_ratings
), mu AS (
    SELECT user_id, avg(rating) AS mu FROM cur GROUP BY user_id
), g AS (
    SELECT film_id, unnest(CASE WHEN len(genres) > 0 THEN genres ELSE ['(none)'] END) AS genre FROM films
)
SELECT c.user_id AS user_id, coalesce(g.genre, '(none)') AS genre, count(*)::BIGINT AS n,
       avg(c.rating) AS mean_rating, avg(c.rating - mu.mu) AS mean_centred
FROM cur c LEFT JOIN g ON g.film_id = c.film_id JOIN mu ON mu.user_id = c.user_id
GROUP BY 1, 2
