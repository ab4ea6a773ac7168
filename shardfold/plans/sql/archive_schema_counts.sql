WITH pairs AS (
  SELECT DISTINCT f[1] AS schema_name, f[2] AS table_name
  FROM (SELECT list_filter(regexp_split_to_array(line, '[\s,]+'), lambda x: x <> '') AS f FROM archive_registry)
  WHERE len(f) >= 2
)
SELECT 'adj_head' AS table_name, arch_schema, count(*) AS rows, count(*) FILTER (WHERE edittm IS NULL) AS null_versions,
       arch_schema IN (SELECT schema_name FROM pairs WHERE table_name = 'adj_head') AS registered
FROM adj_head_arch GROUP BY arch_schema
UNION ALL
SELECT 'adj_dtl' AS table_name, arch_schema, count(*) AS rows, count(*) FILTER (WHERE edittm IS NULL) AS null_versions,
       arch_schema IN (SELECT schema_name FROM pairs WHERE table_name = 'adj_dtl') AS registered
FROM adj_dtl_arch GROUP BY arch_schema
