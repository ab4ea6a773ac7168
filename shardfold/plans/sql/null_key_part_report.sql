WITH pairs AS (
  SELECT DISTINCT f[1] AS schema_name, f[2] AS table_name
  FROM (SELECT list_filter(regexp_split_to_array(line, '[\s,]+'), lambda x: x <> '') AS f FROM archive_registry)
  WHERE len(f) >= 2
),
dtl_arch AS (
  SELECT locno, owner_no, stockadj_no, box_no, item_no, size_no, CAST(NULL AS INTEGER) AS shard_no,
         CAST(adj_qty AS INTEGER) AS adj_qty, edittm, CAST(NULL AS TIMESTAMP) AS createtm, CAST(NULL AS VARCHAR) AS remark
  FROM adj_dtl_arch
  WHERE arch_schema IN (SELECT schema_name FROM pairs WHERE table_name = 'adj_dtl')
),
dtl_stg AS (
  SELECT *, '1' AS spark_isonline FROM adj_dtl_live
  UNION ALL
  SELECT *, '0' AS spark_isonline FROM dtl_arch
),
head_arch AS (
  SELECT locno, owner_no, adj_no, CAST(NULL AS INTEGER) AS shard_no, CAST(NULL AS VARCHAR) AS adj_type, status,
         CAST(NULL AS VARCHAR) AS creator, CAST(NULL AS TIMESTAMP) AS createtm, edittm,
         CAST(total_qty AS DECIMAL(14,2)) AS total_qty, CAST(NULL AS VARCHAR) AS comment
  FROM adj_head_arch
  WHERE arch_schema IN (SELECT schema_name FROM pairs WHERE table_name = 'adj_head')
),
head_stg AS (
  SELECT *, '1' AS spark_isonline FROM adj_head_live
  UNION ALL
  SELECT *, '0' AS spark_isonline FROM head_arch
)
SELECT 'adj_dtl' AS table_name, 'locno' AS key_column, 1 AS position, count(*) FILTER (WHERE locno IS NULL) AS null_rows, count(*) AS rows FROM dtl_stg
UNION ALL
SELECT 'adj_dtl' AS table_name, 'owner_no' AS key_column, 2 AS position, count(*) FILTER (WHERE owner_no IS NULL) AS null_rows, count(*) AS rows FROM dtl_stg
UNION ALL
SELECT 'adj_dtl' AS table_name, 'stockadj_no' AS key_column, 3 AS position, count(*) FILTER (WHERE stockadj_no IS NULL) AS null_rows, count(*) AS rows FROM dtl_stg
UNION ALL
SELECT 'adj_dtl' AS table_name, 'box_no' AS key_column, 4 AS position, count(*) FILTER (WHERE box_no IS NULL) AS null_rows, count(*) AS rows FROM dtl_stg
UNION ALL
SELECT 'adj_dtl' AS table_name, 'item_no' AS key_column, 5 AS position, count(*) FILTER (WHERE item_no IS NULL) AS null_rows, count(*) AS rows FROM dtl_stg
UNION ALL
SELECT 'adj_dtl' AS table_name, 'size_no' AS key_column, 6 AS position, count(*) FILTER (WHERE size_no IS NULL) AS null_rows, count(*) AS rows FROM dtl_stg
UNION ALL
SELECT 'adj_head' AS table_name, 'locno' AS key_column, 1 AS position, count(*) FILTER (WHERE locno IS NULL) AS null_rows, count(*) AS rows FROM head_stg
UNION ALL
SELECT 'adj_head' AS table_name, 'owner_no' AS key_column, 2 AS position, count(*) FILTER (WHERE owner_no IS NULL) AS null_rows, count(*) AS rows FROM head_stg
UNION ALL
SELECT 'adj_head' AS table_name, 'adj_no' AS key_column, 3 AS position, count(*) FILTER (WHERE adj_no IS NULL) AS null_rows, count(*) AS rows FROM head_stg
UNION ALL
SELECT 'work_team' AS table_name, 'team_no' AS key_column, 1 AS position, count(*) FILTER (WHERE team_no IS NULL) AS null_rows, count(*) AS rows FROM work_team_live
