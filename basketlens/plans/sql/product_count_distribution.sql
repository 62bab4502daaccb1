WITH per AS (SELECT consumer_id, count(DISTINCT product_id) AS product_count
             FROM (SELECT l.*, p.product_id, p.category, p.collection, p.color, p.metal, p.theme
  FROM order_lines l LEFT JOIN products p ON l.product_id_with_size = p.product_id_with_size) WHERE consumer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1)
SELECT product_count, count(*) AS consumers FROM (SELECT per.* REPLACE (
     CASE WHEN q.lo IS NOT NULL AND per.product_count < q.lo THEN q.lo
          WHEN q.hi IS NOT NULL AND per.product_count > q.hi THEN q.hi ELSE per.product_count::DOUBLE END AS product_count)
   FROM per per, (SELECT NULL::DOUBLE AS lo, quantile_cont(product_count, 0.9975)::DOUBLE AS hi FROM per) q) GROUP BY 1
