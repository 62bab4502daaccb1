WITH lines AS (
  SELECT file_name, line_no, received_at, raw_line,
         regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS f
  FROM feed_files WHERE feed = 'order' AND line_no > 1),
vals AS (
  SELECT *, list_transform(f, lambda x: CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"'
                                       THEN NULLIF(replace(x[2:-2], '""', '"'), '')
                                       ELSE NULLIF(x, '') END) AS v
  FROM lines),
checked AS (
  SELECT *, coalesce(len(f) = 9 AND (v[5] IS NULL OR (regexp_full_match(v[5], '-?[0-9]+') AND TRY_CAST(v[5] AS INTEGER) IS NOT NULL))
                           AND (v[6] IS NULL OR regexp_full_match(v[6], '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')), FALSE) AS ok FROM vals)
SELECT DISTINCT ON (file_name, line_no) file_name, line_no, v[2] AS order_id, v[3] AS sellout_date,
       v[4] AS consumer_id, TRY_CAST(v[5] AS INTEGER) AS quantity, TRY_CAST(v[6] AS DOUBLE) AS net_value_dkk,
       v[7] AS store_id, v[8] AS store_type, v[9] AS product_id_with_size
FROM checked WHERE ok ORDER BY file_name, line_no, received_at
