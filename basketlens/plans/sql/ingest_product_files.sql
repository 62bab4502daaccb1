WITH lines AS (
  SELECT file_name, line_no, received_at, raw_line,
         regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS f
  FROM feed_files WHERE feed = 'product' AND line_no > 1),
vals AS (
  SELECT *, list_transform(f, lambda x: CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"'
                                       THEN NULLIF(replace(x[2:-2], '""', '"'), '')
                                       ELSE NULLIF(x, '') END) AS v
  FROM lines),
checked AS (
  SELECT *, coalesce(len(f) = 8, FALSE) AS ok FROM vals)
SELECT DISTINCT ON (file_name, line_no) file_name, line_no, received_at, v[2] AS product_id_with_size,
       v[3] AS product_id, v[4] AS category, v[5] AS collection, v[6] AS color, v[7] AS metal, v[8] AS theme
FROM checked WHERE ok ORDER BY file_name, line_no, received_at
