-- Overall rating against the rounded mean sub-rating over classes 1..5, with accuracy, kappa, recall and precision.
WITH r AS (
    SELECT *, (rating_work_life IS NOT NULL)::INT + (rating_culture IS NOT NULL)::INT + (rating_career IS NOT NULL)::INT + (rating_comp IS NOT NULL)::INT + (rating_senior_mgmt IS NOT NULL)::INT AS cnt FROM reviews
), s AS (
    SELECT rating_overall AS actual, CAST(round((0.0 + coalesce(rating_work_life, 0) + coalesce(rating_culture, 0) + coalesce(rating_career, 0) + coalesce(rating_comp, 0) + coalesce(rating_senior_mgmt, 0)) / cnt) AS INTEGER) AS predicted FROM r WHERE cnt > 0
), classes AS (
    SELECT range AS c FROM range(1, 6)
), cnt AS (
    SELECT actual, predicted, count(*) AS n FROM s GROUP BY actual, predicted
), cells AS (
    SELECT a.c AS actual, p.c AS predicted, coalesce(cnt.n, 0) AS n
    FROM classes a CROSS JOIN classes p LEFT JOIN cnt ON cnt.actual = a.c AND cnt.predicted = p.c
), tot AS (
    SELECT sum(n) AS total, sum(n) FILTER (WHERE actual = predicted) AS agree FROM cells
), rt AS (
    SELECT actual AS k, sum(n) AS r FROM cells GROUP BY actual
), ct AS (
    SELECT predicted AS k, sum(n) AS c FROM cells GROUP BY predicted
), pe AS (
    SELECT sum(r * c) / (SELECT total * total FROM tot) AS pe FROM rt JOIN ct ON rt.k = ct.k
), diag AS (
    SELECT actual AS k, n AS d FROM cells WHERE actual = predicted
)
SELECT cells.actual::INTEGER AS actual, cells.predicted::INTEGER AS predicted, cells.n::BIGINT AS n,
       CASE WHEN rt.r > 0 THEN cells.n / rt.r END AS share_of_actual,
       tot.agree / tot.total AS accuracy,
       (tot.agree / tot.total - pe.pe) / (1 - pe.pe) AS kappa,
       CASE WHEN rt.r > 0 THEN diag.d / rt.r END AS recall,
       CASE WHEN ct.c > 0 THEN diag.d / ct.c END AS precision
FROM cells JOIN rt ON cells.actual = rt.k JOIN ct ON cells.actual = ct.k JOIN diag ON cells.actual = diag.k
CROSS JOIN tot CROSS JOIN pe
