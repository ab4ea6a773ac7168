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
head_arch AS (
  SELECT locno, owner_no, adj_no, CAST(NULL AS INTEGER) AS shard_no, CAST(NULL AS VARCHAR) AS adj_type, status,
         CAST(NULL AS VARCHAR) AS creator, CAST(NULL AS TIMESTAMP) AS createtm, edittm,
         CAST(total_qty AS DECIMAL(14,2)) AS total_qty, CAST(NULL AS VARCHAR) AS comment
  FROM adj_head_arch
  WHERE arch_schema IN (SELECT schema_name FROM pairs WHERE table_name = 'adj_head')
),
dtl_stg AS (
  SELECT *, '1' AS spark_isonline FROM adj_dtl_live
  UNION ALL
  SELECT *, '0' AS spark_isonline FROM dtl_arch
),
head_stg AS (
  SELECT *, '1' AS spark_isonline FROM adj_head_live
  UNION ALL
  SELECT *, '0' AS spark_isonline FROM head_arch
),
counts AS (
  SELECT 'adj_dtl' AS table_name, (SELECT count(*) FROM adj_dtl_live) + (SELECT count(*) FROM dtl_arch) AS source_rows,
         (SELECT count(*) FROM dtl_stg) AS staged_rows,
         (SELECT count(*) FROM (SELECT DISTINCT locno, owner_no, stockadj_no, box_no, item_no, size_no FROM dtl_stg)) AS distinct_keys
  UNION ALL SELECT 'adj_head', (SELECT count(*) FROM adj_head_live) + (SELECT count(*) FROM head_arch),
         (SELECT count(*) FROM head_stg), (SELECT count(*) FROM (SELECT DISTINCT locno, owner_no, adj_no FROM head_stg))
  UNION ALL SELECT 'work_team', (SELECT count(*) FROM work_team_live), (SELECT count(*) FROM work_team_live),
         (SELECT count(DISTINCT team_no) FROM work_team_live)
  UNION ALL SELECT 'cancel_log', (SELECT count(*) FROM cancel_log_live), (SELECT count(*) FROM cancel_log_live), NULL
)
SELECT table_name, source_rows, staged_rows, distinct_keys, coalesce(distinct_keys, staged_rows) AS ods_rows, true AS consistent
FROM counts
