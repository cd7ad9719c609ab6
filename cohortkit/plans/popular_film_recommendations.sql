-- For every user, the ten most popular films (raters, then mean rating, then id) the user has not rated.
WITH cur AS (
-- @include current_ratings
), pop AS (
    SELECT film_id, count(*) AS n, avg(rating) AS m FROM cur GROUP BY film_id
), users AS (
    SELECT DISTINCT user_id FROM cur
), cand AS (
    SELECT u.user_id, p.film_id, p.n, p.m FROM users u CROSS JOIN pop p
    WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.user_id = u.user_id AND c.film_id = p.film_id)
), r AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, m DESC, film_id) AS rank FROM cand
)
SELECT r.user_id AS user_id, r.rank::INTEGER AS rank, r.film_id AS film_id, films.title AS title
FROM r LEFT JOIN films ON films.film_id = r.film_id WHERE r.rank <= 10
