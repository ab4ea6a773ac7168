WITH pairs AS (
  SELECT DISTINCT f[1] AS schema_name, f[2] AS table_name
  FROM (SELECT list_filter(regexp_split_to_array(line, '[\s,]+'), lambda x: x <> '') AS f FROM archive_registry)
  WHERE len(f) >= 2
)
SELECT schema_name, table_name FROM pairs
