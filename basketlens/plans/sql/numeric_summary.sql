SELECT 'all' AS subset, 'quantity' AS column_name, count(x)::BIGINT AS count, avg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT quantity::DOUBLE AS x FROM order_lines)
UNION ALL
SELECT 'all' AS subset, 'net_value_dkk' AS column_name, count(x)::BIGINT AS count, avg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT net_value_dkk::DOUBLE AS x FROM order_lines)
UNION ALL
SELECT 'purchases' AS subset, 'quantity' AS column_name, count(x)::BIGINT AS count, avg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT quantity::DOUBLE AS x FROM (SELECT l.*, p.product_id, p.category, p.collection, p.color, p.metal, p.theme
  FROM order_lines l LEFT JOIN products p ON l.product_id_with_size = p.product_id_with_size) WHERE quantity > 0)
UNION ALL
SELECT 'purchases' AS subset, 'net_value_dkk' AS column_name, count(x)::BIGINT AS count, avg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT net_value_dkk::DOUBLE AS x FROM (SELECT l.*, p.product_id, p.category, p.collection, p.color, p.metal, p.theme
  FROM order_lines l LEFT JOIN products p ON l.product_id_with_size = p.product_id_with_size) WHERE quantity > 0)
