SELECT 'order_lines' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, count(*) FILTER (WHERE n > 1 AND variants > 1) AS conflicting_keys
FROM (
    SELECT line_index, count(*) AS n, count(DISTINCT t) AS variants
    FROM order_lines AS t
    GROUP BY line_index
)
UNION ALL
SELECT 'products' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, count(*) FILTER (WHERE n > 1 AND variants > 1) AS conflicting_keys
FROM (
    SELECT product_id_with_size, count(*) AS n, count(DISTINCT t) AS variants
    FROM products AS t
    GROUP BY product_id_with_size
)
