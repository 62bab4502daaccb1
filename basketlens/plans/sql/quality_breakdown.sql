WITH f AS (
  SELECT order_id, consumer_id IS NULL AS consumer_id_is_null, product_id IS NULL AS product_id_is_null,
         coalesce(quantity < 0, FALSE) AS quantity_is_negative, store_type, quantity
  FROM (SELECT l.*, p.product_id, p.category, p.collection, p.color, p.metal, p.theme
  FROM order_lines l LEFT JOIN products p ON l.product_id_with_size = p.product_id_with_size))
SELECT 1 AS grouping, consumer_id_is_null, product_id_is_null, quantity_is_negative, store_type,
       NULL::INT AS quantity, count(order_id) AS total_rows
FROM f GROUP BY 2, 3, 4, 5
UNION ALL
SELECT 2, NULL, NULL, quantity_is_negative, store_type, NULL, count(order_id) FROM f GROUP BY 4, 5
UNION ALL
SELECT 3, NULL, product_id_is_null, NULL, NULL, quantity, count(order_id) FROM f GROUP BY 3, 6
UNION ALL
SELECT 4, consumer_id_is_null, NULL, NULL, store_type, NULL, count(order_id) FROM f GROUP BY 2, 5
