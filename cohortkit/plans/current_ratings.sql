-- Newest rating per (user, film): latest rated_at, ties to the higher rating; n_versions counts rows seen.
SELECT user_id, film_id, rating, rated_at, n_versions FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, film_id ORDER BY rated_at DESC, rating DESC) AS r,
           count(*) OVER (PARTITION BY user_id, film_id) AS n_versions
    FROM film_ratings
) WHERE r = 1
