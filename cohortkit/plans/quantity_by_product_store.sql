-- Units and transactions per (store, cleaned product) after removing repeated lines, ranked within store.
WITH d AS (
    SELECT DISTINCT * FROM basket_lines
), c AS (
    SELECT store_id, lower(trim(product)) AS product, quantity, transaction_id FROM d WHERE product IS NOT NULL
), g AS (
    SELECT store_id, product, sum(quantity) AS units, count(DISTINCT transaction_id) AS n_transactions
    FROM c GROUP BY store_id, product
)
SELECT store_id, product, units::BIGINT AS units, n_transactions::BIGINT AS n_transactions,
       (rank() OVER (PARTITION BY store_id ORDER BY units DESC))::INTEGER AS store_rank
FROM g
