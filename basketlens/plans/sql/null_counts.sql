WITH e AS (SELECT l.*, p.product_id, p.category, p.collection, p.color, p.metal, p.theme
  FROM order_lines l LEFT JOIN products p ON l.product_id_with_size = p.product_id_with_size)
SELECT 'order_lines' AS table_name, column_name, null_count FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE line_index IS NULL) AS line_index,
                  count(*) FILTER (WHERE order_id IS NULL) AS order_id,
                  count(*) FILTER (WHERE sellout_date IS NULL) AS sellout_date,
                  count(*) FILTER (WHERE consumer_id IS NULL) AS consumer_id,
                  count(*) FILTER (WHERE quantity IS NULL) AS quantity,
                  count(*) FILTER (WHERE net_value_dkk IS NULL OR isnan(net_value_dkk)) AS net_value_dkk,
                  count(*) FILTER (WHERE store_id IS NULL) AS store_id,
                  count(*) FILTER (WHERE store_type IS NULL) AS store_type,
                  count(*) FILTER (WHERE product_id_with_size IS NULL) AS product_id_with_size
           FROM order_lines) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'products', column_name, null_count FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE product_id_with_size IS NULL) AS product_id_with_size,
                  count(*) FILTER (WHERE product_id IS NULL) AS product_id,
                  count(*) FILTER (WHERE category IS NULL) AS category,
                  count(*) FILTER (WHERE collection IS NULL) AS collection,
                  count(*) FILTER (WHERE color IS NULL) AS color,
                  count(*) FILTER (WHERE metal IS NULL) AS metal,
                  count(*) FILTER (WHERE theme IS NULL) AS theme
           FROM products) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'enriched_lines', column_name, null_count FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE line_index IS NULL) AS line_index,
                  count(*) FILTER (WHERE order_id IS NULL) AS order_id,
                  count(*) FILTER (WHERE sellout_date IS NULL) AS sellout_date,
                  count(*) FILTER (WHERE consumer_id IS NULL) AS consumer_id,
                  count(*) FILTER (WHERE quantity IS NULL) AS quantity,
                  count(*) FILTER (WHERE net_value_dkk IS NULL OR isnan(net_value_dkk)) AS net_value_dkk,
                  count(*) FILTER (WHERE store_id IS NULL) AS store_id,
                  count(*) FILTER (WHERE store_type IS NULL) AS store_type,
                  count(*) FILTER (WHERE product_id_with_size IS NULL) AS product_id_with_size,
                  count(*) FILTER (WHERE product_id IS NULL) AS product_id,
                  count(*) FILTER (WHERE category IS NULL) AS category,
                  count(*) FILTER (WHERE collection IS NULL) AS collection,
                  count(*) FILTER (WHERE color IS NULL) AS color,
                  count(*) FILTER (WHERE metal IS NULL) AS metal,
                  count(*) FILTER (WHERE theme IS NULL) AS theme
           FROM e) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
