-- with: basket_members
WITH RECURSIVE links AS (
    SELECT one.sku, other.sku AS neighbour, count(*) AS weight
    FROM basket_members AS one JOIN basket_members AS other USING (order_id)
    WHERE one.sku <> other.sku
    GROUP BY ALL
), products AS (
    SELECT sku, count(*) AS neighbour_count, sum(weight)::BIGINT AS total_weight,
           count(*) OVER () AS n
    FROM links
    GROUP BY sku
), scores AS (
    SELECT 0 AS iteration, sku, 1 / n AS score FROM products
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15 / min(n) + 0.85 * sum(score * weight / total_weight)
    FROM scores JOIN links USING (sku) JOIN products USING (sku)
    WHERE iteration < 20
    GROUP BY iteration, neighbour
)
SELECT sku, neighbour_count, total_weight, score
FROM products JOIN scores USING (sku)
WHERE iteration = 20
