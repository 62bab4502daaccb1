SELECT line_index, sellout_date, sale_date,
       (isodow(sale_date) - 1)::INT AS weekday,
       dayofyear(sale_date)::INT AS day_of_year,
       dayname(sale_date) AS weekday_name
FROM (SELECT line_index, sellout_date, CASE WHEN regexp_full_match(sellout_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(sellout_date, '%Y-%m-%d')::DATE END AS sale_date FROM order_lines)
