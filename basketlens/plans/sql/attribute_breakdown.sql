WITH e AS (SELECT l.*, p.product_id, p.category, p.collection, p.color, p.metal, p.theme
  FROM order_lines l LEFT JOIN products p ON l.product_id_with_size = p.product_id_with_size),
s AS (
  SELECT 'collection' AS attribute, collection AS value, consumer_id, order_id FROM e
  UNION ALL SELECT 'color', color, consumer_id, order_id FROM e
  UNION ALL SELECT 'metal', metal, consumer_id, order_id FROM e
  UNION ALL SELECT 'theme', theme, consumer_id, order_id FROM e),
total AS (SELECT count(*) AS n FROM e)
SELECT attribute, value, count(DISTINCT consumer_id) AS dist_consumers, count(DISTINCT order_id) AS dist_order,
       count(order_id) AS purchases, count(*) AS items,
       round_even(100.0 * count(*) / any_value(total.n), 2) AS items_pct
FROM s, total GROUP BY 1, 2
ORDER BY purchases DESC, dist_order DESC, dist_consumers DESC
