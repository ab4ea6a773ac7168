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
dtl_latest AS (
  SELECT * FROM dtl_stg
  QUALIFY row_number() OVER (PARTITION BY locno, owner_no, stockadj_no, box_no, item_no, size_no ORDER BY coalesce(edittm, TIMESTAMP '2017-01-01 00:00:00') DESC, spark_isonline DESC, shard_no DESC NULLS LAST, adj_qty DESC NULLS LAST, edittm DESC NULLS LAST, createtm DESC NULLS LAST, remark DESC NULLS LAST) = 1
),
team_one AS (
  SELECT * FROM work_team_live
  QUALIFY row_number() OVER (PARTITION BY team_no ORDER BY locno DESC NULLS LAST, team_name DESC NULLS LAST,
    leader DESC NULLS LAST, shard_no DESC NULLS LAST, status DESC NULLS LAST) = 1
)
SELECT 'adj_dtl' AS table_name, false AS skipped, (SELECT count(*) FROM dtl_stg) AS staged_rows,
       (SELECT count(*) FROM dtl_latest) AS ods_rows,
       (SELECT count(DISTINCT strftime(coalesce(edittm, TIMESTAMP '2017-01-01 00:00:00'), '%Y%m')) FROM dtl_latest) AS partitions
UNION ALL SELECT 'adj_head', true, NULL, NULL, NULL
UNION ALL SELECT 'work_team', false, (SELECT count(*) FROM work_team_live), (SELECT count(*) FROM team_one), 1
UNION ALL SELECT 'cancel_log', true, NULL, NULL, NULL
