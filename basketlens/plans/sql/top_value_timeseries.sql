WITH e AS (SELECT *, CASE WHEN regexp_full_match(sellout_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(sellout_date, '%Y-%m-%d')::DATE END AS d FROM (SELECT l.*, p.product_id, p.category, p.collection, p.color, p.metal, p.theme
  FROM order_lines l LEFT JOIN products p ON l.product_id_with_size = p.product_id_with_size)),
s AS (
  SELECT 'store_type' AS attribute, store_type AS value, coalesce(net_value_dkk, 0) AS v FROM e
  UNION ALL SELECT 'collection', collection, coalesce(net_value_dkk, 0) FROM e
  UNION ALL SELECT 'color', color, coalesce(net_value_dkk, 0) FROM e
  UNION ALL SELECT 'metal', metal, coalesce(net_value_dkk, 0) FROM e
  UNION ALL SELECT 'theme', theme, coalesce(net_value_dkk, 0) FROM e),
top AS (
  SELECT * FROM (
    SELECT attribute, value, net_value,
           row_number() OVER (PARTITION BY attribute ORDER BY net_value DESC, value ASC)::INT AS rank
    FROM (SELECT attribute, value, sum(v) AS net_value FROM s WHERE value IS NOT NULL GROUP BY 1, 2))
  WHERE rank <= 10),
s2 AS (
  SELECT 'store_type' AS attribute, store_type AS value, d, coalesce(net_value_dkk, 0) AS v FROM e
  UNION ALL SELECT 'collection', collection, d, coalesce(net_value_dkk, 0) FROM e
  UNION ALL SELECT 'color', color, d, coalesce(net_value_dkk, 0) FROM e
  UNION ALL SELECT 'metal', metal, d, coalesce(net_value_dkk, 0) FROM e
  UNION ALL SELECT 'theme', theme, d, coalesce(net_value_dkk, 0) FROM e)
SELECT s2.attribute, s2.d AS sellout_date, s2.value, sum(s2.v) AS net_value
FROM s2 JOIN top ON s2.attribute = top.attribute AND s2.value = top.value
WHERE s2.d IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 2, 3
