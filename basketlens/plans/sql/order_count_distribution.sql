WITH per AS (SELECT consumer_id, count(DISTINCT order_id) AS order_count
             FROM order_lines WHERE consumer_id IS NOT NULL GROUP BY 1)
SELECT order_count, count(*) AS consumers FROM (SELECT per.* REPLACE (
     CASE WHEN q.lo IS NOT NULL AND per.order_count < q.lo THEN q.lo
          WHEN q.hi IS NOT NULL AND per.order_count > q.hi THEN q.hi ELSE per.order_count::DOUBLE END AS order_count)
   FROM per per, (SELECT quantile_cont(order_count, 0.00025)::DOUBLE AS lo, quantile_cont(order_count, 0.9975)::DOUBLE AS hi FROM per) q) GROUP BY 1
