-- ROC points (one per distinct mean sub-rating, plus a start row) and the area with ties counted half.
WITH r AS (
    SELECT *, (rating_work_life IS NOT NULL)::INT + (rating_culture IS NOT NULL)::INT + (rating_career IS NOT NULL)::INT + (rating_comp IS NOT NULL)::INT + (rating_senior_mgmt IS NOT NULL)::INT AS cnt FROM reviews
), s AS (
    SELECT rating_recommend_to_friend = 'POSITIVE' AS pos, (0.0 + coalesce(rating_work_life, 0) + coalesce(rating_culture, 0) + coalesce(rating_career, 0) + coalesce(rating_comp, 0) + coalesce(rating_senior_mgmt, 0)) / cnt AS score
    FROM r WHERE cnt > 0 AND rating_recommend_to_friend IS NOT NULL
), ps AS (
    SELECT score, count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS q FROM s GROUP BY score
), tot AS (
    SELECT sum(p) AS np, sum(q) AS nn FROM ps
), cur AS (
    SELECT score, p, q,
           sum(p) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
           sum(q) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
           coalesce(sum(q) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
    FROM ps
), auc AS (
    SELECT sum(p * (nb + 0.5 * q)) / ((SELECT np FROM tot) * (SELECT nn FROM tot)) AS auc FROM cur
)
SELECT CAST(NULL AS DOUBLE) AS threshold, 0.0::DOUBLE AS tpr, 0.0::DOUBLE AS fpr, auc.auc AS auc,
       tot.np::BIGINT AS n_pos, tot.nn::BIGINT AS n_neg
FROM auc CROSS JOIN tot
UNION ALL
SELECT cur.score, cur.tp / tot.np, cur.fp / tot.nn, auc.auc, tot.np::BIGINT, tot.nn::BIGINT
FROM cur CROSS JOIN auc CROSS JOIN tot
