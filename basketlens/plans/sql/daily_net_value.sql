SELECT d AS sellout_date, sum(coalesce(net_value_dkk, 0)) AS net_value
FROM (SELECT CASE WHEN regexp_full_match(sellout_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(sellout_date, '%Y-%m-%d')::DATE END AS d, net_value_dkk FROM order_lines) WHERE d IS NOT NULL
GROUP BY 1 ORDER BY 1
