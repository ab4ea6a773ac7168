WITH pairs AS (
  SELECT DISTINCT f[1] AS schema_name, f[2] AS table_name
  FROM (SELECT list_filter(regexp_split_to_array(line, '[\s,]+'), lambda x: x <> '') AS f FROM archive_registry)
  WHERE len(f) >= 2
),
head_arch AS (
  SELECT locno, owner_no, adj_no, CAST(NULL AS INTEGER) AS shard_no, CAST(NULL AS VARCHAR) AS adj_type, status,
         CAST(NULL AS VARCHAR) AS creator, CAST(NULL AS TIMESTAMP) AS createtm, edittm,
         CAST(total_qty AS DECIMAL(14,2)) AS total_qty, CAST(NULL AS VARCHAR) AS comment
  FROM adj_head_arch
  WHERE arch_schema IN (SELECT schema_name FROM pairs WHERE table_name = 'adj_head')
)
SELECT *, '1' AS spark_isonline, '1' AS mode FROM adj_head_live
UNION ALL SELECT *, '0', '2' FROM head_arch
UNION ALL SELECT *, '1', '3' FROM adj_head_live
UNION ALL SELECT *, '0', '3' FROM head_arch
