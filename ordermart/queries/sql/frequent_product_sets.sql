-- with: basket_members
WITH singles AS (
    SELECT sku, count(*) AS baskets, (SELECT count(DISTINCT order_id) FROM basket_members) AS n
    FROM basket_members
    GROUP BY sku
), members AS (
    SELECT order_id, sku, n, baskets / n AS share
    FROM basket_members JOIN singles USING (sku)
    WHERE baskets >= 3 AND 1000 * baskets >= n
), pairs AS (
    SELECT order_id, one.n, one.sku AS sku_1, two.sku AS sku_2, one.share * two.share AS expected
    FROM members AS one JOIN members AS two USING (order_id)
    WHERE one.sku < two.sku
), held AS (
    SELECT n, sku_1, sku_2, NULL AS sku_3, expected FROM pairs
    UNION ALL
    SELECT pairs.n, sku_1, sku_2, sku, expected * share
    FROM pairs JOIN members USING (order_id)
    WHERE sku_2 < sku
)
SELECT sku_1, sku_2, sku_3, count(*) AS basket_count, basket_count / min(n) AS support,
       support / min(expected) AS lift
FROM held
GROUP BY sku_1, sku_2, sku_3
HAVING basket_count >= 3 AND 1000 * basket_count >= min(n)
