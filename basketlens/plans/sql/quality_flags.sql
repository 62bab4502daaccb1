SELECT line_index,
       consumer_id IS NULL AS consumer_id_is_null,
       product_id IS NULL AS product_id_is_null,
       coalesce(quantity < 0, FALSE) AS quantity_is_negative
FROM (SELECT l.*, p.product_id, p.category, p.collection, p.color, p.metal, p.theme
  FROM order_lines l LEFT JOIN products p ON l.product_id_with_size = p.product_id_with_size)
