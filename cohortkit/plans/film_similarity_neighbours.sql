-- For each film, its thirty most similar co-rated films by cosine of user z-scores (missing as zero).
WITH z AS (
-- @include pruned_ratings
), zz AS (
    SELECT * FROM z WHERE z IS NOT NULL
), norms AS (
    SELECT film_id, sqrt(sum(z * z)) AS nrm FROM zz GROUP BY film_id
), dots AS (
    SELECT a.film_id AS fa, b.film_id AS fb, sum(a.z * b.z) AS dot
    FROM zz a JOIN zz b ON a.user_id = b.user_id AND a.film_id <> b.film_id GROUP BY 1, 2
), sim AS (
    SELECT fa, fb, dot / (na.nrm * nb.nrm) AS s
    FROM dots JOIN norms na ON na.film_id = fa JOIN norms nb ON nb.film_id = fb
    WHERE na.nrm > 0 AND nb.nrm > 0 AND dot <> 0
)
SELECT fa AS film_id, rank::INTEGER AS rank, fb AS neighbour_id, s AS similarity FROM (
    SELECT *, row_number() OVER (PARTITION BY fa ORDER BY s DESC, fb) AS rank FROM sim
) WHERE rank <= 30
