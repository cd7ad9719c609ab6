-- Per neighbourhood: quartiles, whiskers, notches, outliers and a 20-bin histogram of sale price.
WITH g AS (
    SELECT min(sale_price) AS lo, max(sale_price) AS hi FROM house_sales
), q AS (
    SELECT neighborhood, count(*) AS n, quantile_cont(sale_price, 0.25) AS q1, quantile_cont(sale_price, 0.5) AS median,
           quantile_cont(sale_price, 0.75) AS q3
    FROM house_sales GROUP BY neighborhood
), r AS (
    SELECT h.neighborhood, h.sale_price, q.q1 - 1.5 * (q.q3 - q.q1) AS lf, q.q3 + 1.5 * (q.q3 - q.q1) AS hf,
           least(floor((h.sale_price - g.lo) / ((g.hi - g.lo) / 20)), 19)::INTEGER AS b
    FROM house_sales h JOIN q ON h.neighborhood = q.neighborhood CROSS JOIN g
), w AS (
    SELECT neighborhood, min(sale_price) FILTER (WHERE sale_price >= lf) AS whisker_low,
           max(sale_price) FILTER (WHERE sale_price <= hf) AS whisker_high,
           count(*) FILTER (WHERE sale_price < lf OR sale_price > hf) AS n_outliers
    FROM r GROUP BY neighborhood
), bins AS (
    SELECT q.neighborhood, s.i, (SELECT count(*) FROM r WHERE r.neighborhood = q.neighborhood AND r.b = s.i) AS c
    FROM q CROSS JOIN generate_series(0, 19) s(i)
), hist AS (
    SELECT neighborhood, list(c::BIGINT ORDER BY i) AS hist FROM bins GROUP BY neighborhood
)
SELECT q.neighborhood, q.n::BIGINT AS n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr, w.whisker_low, w.whisker_high,
       q.median - 1.58 * (q.q3 - q.q1) / sqrt(q.n) AS notch_low, q.median + 1.58 * (q.q3 - q.q1) / sqrt(q.n) AS notch_high,
       w.n_outliers::BIGINT AS n_outliers, hist.hist
FROM q JOIN w ON q.neighborhood = w.neighborhood JOIN hist ON q.neighborhood = hist.neighborhood
