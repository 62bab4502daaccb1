WITH b AS (SELECT order_id, count(*) AS count_items, count(DISTINCT product_id) AS dist_items
           FROM (SELECT l.*, p.product_id, p.category, p.collection, p.color, p.metal, p.theme
  FROM order_lines l LEFT JOIN products p ON l.product_id_with_size = p.product_id_with_size) WHERE quantity > 0 AND product_id IS NOT NULL GROUP BY order_id),
q AS (SELECT quantile_cont(count_items, 0.995) AS qc, quantile_cont(dist_items, 0.995) AS qd FROM b),
c AS (SELECT CASE WHEN count_items > qc THEN qc ELSE count_items::DOUBLE END AS ci,
             CASE WHEN dist_items > qd THEN qd ELSE dist_items::DOUBLE END AS di FROM b, q),
cf AS (SELECT ci AS items, count(*) AS count_freq FROM c GROUP BY 1),
df AS (SELECT di AS items, count(*) AS dist_freq FROM c GROUP BY 1)
SELECT coalesce(cf.items, df.items) AS items, coalesce(count_freq, 0) AS count_freq, coalesce(dist_freq, 0) AS dist_freq
FROM cf FULL OUTER JOIN df ON cf.items = df.items
