SELECT CASE WHEN CASE WHEN regexp_full_match(sellout_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(sellout_date, '%Y-%m-%d')::DATE END IS NOT NULL THEN TRUE END AS sellout_date_is_valid_date,
       count(*) AS count
FROM order_lines GROUP BY 1
