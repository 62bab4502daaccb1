SELECT collection, color, metal, theme, store_type, count(order_id) AS n_rows
FROM (SELECT l.*, p.product_id, p.category, p.collection, p.color, p.metal, p.theme
  FROM order_lines l LEFT JOIN products p ON l.product_id_with_size = p.product_id_with_size) WHERE quantity > 0 AND net_value_dkk < 0
GROUP BY ALL
