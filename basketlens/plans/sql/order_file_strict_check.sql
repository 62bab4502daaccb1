WITH lines AS (
  SELECT file_name, line_no, received_at, raw_line,
         regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS f
  FROM feed_files WHERE feed = 'order' ),
vals AS (
  SELECT *, list_transform(f, lambda x: CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"'
                                       THEN NULLIF(replace(x[2:-2], '""', '"'), '')
                                       ELSE NULLIF(x, '') END) AS v
  FROM lines),
checked AS (
  SELECT *, coalesce(len(f) = 9 AND (v[5] IS NULL OR (regexp_full_match(v[5], '-?[0-9]+') AND TRY_CAST(v[5] AS INTEGER) IS NOT NULL))
                           AND (v[6] IS NULL OR regexp_full_match(v[6], '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')), FALSE) AS ok FROM vals),
per_line AS (SELECT file_name, received_at, line_no, bool_or(NOT ok) AND line_no > 1 AS bad FROM checked GROUP BY 1, 2, 3)
SELECT file_name, received_at, count(*) FILTER (WHERE line_no > 1) AS data_lines, count(*) FILTER (WHERE bad) AS malformed_lines,
       count(*) FILTER (WHERE bad) = 0 AS passes
FROM per_line GROUP BY 1, 2
