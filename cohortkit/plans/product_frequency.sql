-- Share of baskets containing each cleaned product, its rank, and basket-size summary.
WITH bi AS (
    SELECT DISTINCT transaction_id, lower(trim(product)) AS product FROM basket_lines WHERE product IS NOT NULL
), sizes AS (
    SELECT transaction_id, count(*) AS k FROM bi GROUP BY transaction_id
), tot AS (
    SELECT count(*) AS n, avg(k) AS m FROM sizes
), c AS (
    SELECT product, count(*) AS n_baskets FROM bi GROUP BY product
)
SELECT product, n_baskets::BIGINT AS n_baskets, n_baskets / tot.n AS support,
       (row_number() OVER (ORDER BY n_baskets DESC, product))::INTEGER AS rank,
       tot.n::BIGINT AS n_total_baskets, tot.m AS mean_basket_size
FROM c CROSS JOIN tot
