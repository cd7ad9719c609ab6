-- Job titles trimmed and lower-cased; the five commonest (ties kept) and 'other' for the rest.
WITH k AS (
    SELECT coalesce(lower(trim(job_title)), 'other') AS key FROM reviews
), c AS (
    SELECT key, count(*) AS cnt FROM k GROUP BY key
), th AS (
    SELECT min(cnt) AS t FROM (SELECT cnt FROM c WHERE key <> 'other' ORDER BY cnt DESC, key LIMIT 5)
), g AS (
    SELECT CASE WHEN key <> 'other' AND cnt >= (SELECT t FROM th) THEN key ELSE 'other' END AS level, sum(cnt) AS n_reviews
    FROM c GROUP BY 1
)
SELECT level, n_reviews::BIGINT AS n_reviews, n_reviews / (SELECT count(*) FROM reviews) AS share,
       (CASE WHEN level = 'other' THEN (SELECT count(DISTINCT n_reviews) FROM g WHERE level <> 'other') + 1
             ELSE dense_rank() OVER (PARTITION BY level = 'other' ORDER BY n_reviews DESC) END)::INTEGER AS rank
FROM g
