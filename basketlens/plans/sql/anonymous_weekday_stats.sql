WITH a AS (SELECT CASE WHEN regexp_full_match(sellout_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(sellout_date, '%Y-%m-%d')::DATE END AS d, product_id_with_size FROM order_lines WHERE consumer_id IS NULL),
daily AS (SELECT d, count(product_id_with_size) AS n FROM a
          WHERE d IS NOT NULL AND d < DATE '2023-11-14' AND d <> DATE '2023-03-18' GROUP BY 1),
total AS (SELECT sum(n) AS t FROM daily)
SELECT dayname(d) AS day_of_week, sum(n)::BIGINT AS null_consumer_id_count, avg(n) AS null_consumer_id_mean,
       stddev_samp(n) AS null_consumer_id_std,
       round_even(100.0 * sum(n) / any_value(total.t), 2) AS null_consumer_id_count_pct
FROM daily, total GROUP BY 1 ORDER BY 2 DESC
