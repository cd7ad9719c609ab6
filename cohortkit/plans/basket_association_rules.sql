-- Rules A -> c with one consequent at support 0.01 and confidence 0.8 (itemsets up to four products).
WITH bi AS (
    SELECT DISTINCT transaction_id, lower(trim(product)) AS item FROM basket_lines WHERE product IS NOT NULL
), n AS (
    SELECT count(DISTINCT transaction_id) AS n, 0.01 * count(DISTINCT transaction_id) AS m FROM bi
), f1 AS (
    SELECT item AS i1, count(*) AS freq FROM bi GROUP BY item HAVING count(*) >= (SELECT m FROM n)
), b1 AS (
    SELECT bi.transaction_id, bi.item FROM bi JOIN f1 ON bi.item = f1.i1
), f2 AS (
    SELECT a.item AS i1, b.item AS i2, count(*) AS freq
    FROM b1 a JOIN b1 b ON a.transaction_id = b.transaction_id AND a.item < b.item
    GROUP BY 1, 2 HAVING count(*) >= (SELECT m FROM n)
), f3 AS (
    SELECT a.item AS i1, b.item AS i2, c.item AS i3, count(*) AS freq
    FROM b1 a JOIN b1 b ON a.transaction_id = b.transaction_id AND a.item < b.item
              JOIN b1 c ON a.transaction_id = c.transaction_id AND b.item < c.item
    GROUP BY 1, 2, 3 HAVING count(*) >= (SELECT m FROM n)
), f4 AS (
    SELECT a.item AS i1, b.item AS i2, c.item AS i3, d.item AS i4, count(*) AS freq
    FROM b1 a JOIN b1 b ON a.transaction_id = b.transaction_id AND a.item < b.item
              JOIN b1 c ON a.transaction_id = c.transaction_id AND b.item < c.item
              JOIN b1 d ON a.transaction_id = d.transaction_id AND c.item < d.item
    GROUP BY 1, 2, 3, 4 HAVING count(*) >= (SELECT m FROM n)
), fs AS (
    SELECT [i1] AS items, freq FROM f1
    UNION ALL SELECT [i1, i2], freq FROM f2
    UNION ALL SELECT [i1, i2, i3], freq FROM f3
    UNION ALL SELECT [i1, i2, i3, i4], freq FROM f4
), r AS (
    SELECT list_filter(s.items, lambda x: x <> t.c) AS antecedent, t.c AS consequent, s.freq AS freq_s
    FROM fs s CROSS JOIN LATERAL (SELECT unnest(s.items) AS c) t
    WHERE len(s.items) >= 2
)
SELECT r.antecedent AS antecedent, r.consequent AS consequent, r.freq_s / (SELECT n FROM n) AS support,
       r.freq_s / a.freq AS confidence, (r.freq_s / a.freq) / (c1.freq / (SELECT n FROM n)) AS lift
FROM r JOIN fs a ON a.items = r.antecedent JOIN f1 c1 ON c1.i1 = r.consequent
WHERE r.freq_s / a.freq >= 0.8
