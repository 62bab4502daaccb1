WITH e AS (SELECT l.*, p.product_id, p.category, p.collection, p.color, p.metal, p.theme
  FROM order_lines l LEFT JOIN products p ON l.product_id_with_size = p.product_id_with_size),
s AS (
  SELECT DISTINCT 'category' AS attribute, category AS value FROM e
  UNION SELECT DISTINCT 'collection', collection FROM e
  UNION SELECT DISTINCT 'color', color FROM e
  UNION SELECT DISTINCT 'metal', metal FROM e
  UNION SELECT DISTINCT 'theme', theme FROM e
  UNION SELECT DISTINCT 'store_type', store_type FROM e
)
SELECT attribute, value,
       row_number() OVER (PARTITION BY attribute ORDER BY value ASC NULLS LAST)::INT AS position
FROM s
