WITH e AS (SELECT * FROM (SELECT l.*, p.product_id, p.category, p.collection, p.color, p.metal, p.theme
  FROM order_lines l LEFT JOIN products p ON l.product_id_with_size = p.product_id_with_size) WHERE quantity > 0 AND product_id IS NOT NULL),
b AS (SELECT order_id, count(DISTINCT category) AS category, count(DISTINCT collection) AS collection,
             count(DISTINCT color) AS color, count(DISTINCT metal) AS metal, count(DISTINCT theme) AS theme
      FROM e GROUP BY order_id)
SELECT attribute, distinct_values::INT AS distinct_values, count(*) AS orders
FROM (UNPIVOT b ON category, collection, color, metal, theme INTO NAME attribute VALUE distinct_values)
GROUP BY 1, 2
