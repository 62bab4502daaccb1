WITH per AS (SELECT consumer_id, count(DISTINCT order_id) AS order_count, count(DISTINCT CASE WHEN regexp_full_match(sellout_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(sellout_date, '%Y-%m-%d')::DATE END) AS day_count
             FROM order_lines WHERE consumer_id IS NOT NULL GROUP BY 1),
c1 AS (SELECT per.* REPLACE (
     CASE WHEN q.lo IS NOT NULL AND per.order_count < q.lo THEN q.lo
          WHEN q.hi IS NOT NULL AND per.order_count > q.hi THEN q.hi ELSE per.order_count::DOUBLE END AS order_count)
   FROM per per, (SELECT quantile_cont(order_count, 0.002)::DOUBLE AS lo, quantile_cont(order_count, 0.998)::DOUBLE AS hi FROM per) q),
c2 AS (SELECT per.* REPLACE (
     CASE WHEN q.lo IS NOT NULL AND per.day_count < q.lo THEN q.lo
          WHEN q.hi IS NOT NULL AND per.day_count > q.hi THEN q.hi ELSE per.day_count::DOUBLE END AS day_count)
   FROM c1 per, (SELECT NULL::DOUBLE AS lo, quantile_cont(day_count, 0.998)::DOUBLE AS hi FROM c1) q),
total AS (SELECT count(*) AS n FROM per)
SELECT day_count, order_count, count(*) AS consumers,
       round_even(100.0 * count(*) / any_value(total.n), 2) AS consumer_pct
FROM c2, total GROUP BY 1, 2
