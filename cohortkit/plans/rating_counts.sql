-- The ten most rated films (ties by film_id) with titles, and user, film and density totals.
WITH cur AS (
-- @include current_ratings
), pf AS (
    SELECT film_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM cur GROUP BY film_id
), top AS (
    SELECT *, row_number() OVER (ORDER BY n_ratings DESC, film_id) AS rank FROM pf QUALIFY rank <= 10
), tot AS (
    SELECT count(*) AS n, count(DISTINCT user_id) AS u, count(DISTINCT film_id) AS f FROM cur
)
SELECT top.rank::INTEGER AS rank, top.film_id AS film_id, films.title AS title, top.n_ratings::BIGINT AS n_ratings,
       top.mean_rating AS mean_rating, tot.u::BIGINT AS n_users, tot.f::BIGINT AS n_films, tot.n / (tot.u * tot.f) AS density
FROM top LEFT JOIN films ON films.film_id = top.film_id CROSS JOIN tot
