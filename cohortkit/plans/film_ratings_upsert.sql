-- The keyed current-ratings table after merging every batch: newest rating per (user, film).
WITH cur AS (
-- @include current_ratings
)
SELECT user_id, film_id, rating, rated_at, n_versions::BIGINT AS n_versions FROM cur
