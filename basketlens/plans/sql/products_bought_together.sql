WITH baskets AS (
    SELECT DISTINCT l.order_id, p.product_id
    FROM order_lines l
    JOIN products p ON l.product_id_with_size = p.product_id_with_size
    WHERE l.quantity > 0 AND l.order_id IS NOT NULL AND p.product_id IS NOT NULL
),
alone AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
    FROM baskets a
    JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id
)
SELECT product_a, product_b, pairs.n AS baskets_both, x.n AS baskets_a, y.n AS baskets_b,
       pairs.n * (SELECT count(DISTINCT order_id) FROM baskets) / (x.n::DOUBLE * y.n) AS lift
FROM pairs
JOIN alone x ON x.product_id = product_a
JOIN alone y ON y.product_id = product_b
