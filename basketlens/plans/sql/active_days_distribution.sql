WITH per AS (SELECT consumer_id, count(DISTINCT CASE WHEN regexp_full_match(sellout_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(sellout_date, '%Y-%m-%d')::DATE END) AS day_count
             FROM order_lines WHERE consumer_id IS NOT NULL GROUP BY 1)
SELECT day_count, count(*) AS consumers FROM (SELECT per.* REPLACE (
     CASE WHEN q.lo IS NOT NULL AND per.day_count < q.lo THEN q.lo
          WHEN q.hi IS NOT NULL AND per.day_count > q.hi THEN q.hi ELSE per.day_count::DOUBLE END AS day_count)
   FROM per per, (SELECT NULL::DOUBLE AS lo, quantile_cont(day_count, 0.9975)::DOUBLE AS hi FROM per) q) GROUP BY 1
