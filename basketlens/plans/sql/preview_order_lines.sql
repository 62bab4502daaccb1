SELECT * FROM order_lines ORDER BY line_index LIMIT 3
