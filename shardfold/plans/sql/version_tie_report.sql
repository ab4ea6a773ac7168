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
ranked AS (
  SELECT *, rank() OVER (PARTITION BY locno, owner_no, stockadj_no, box_no, item_no, size_no ORDER BY coalesce(edittm, TIMESTAMP '2017-01-01 00:00:00') DESC, spark_isonline DESC) AS r FROM dtl_stg
),
top AS (SELECT * EXCLUDE (r) FROM ranked WHERE r = 1)
SELECT locno, owner_no, stockadj_no, box_no, item_no, size_no, count(*) AS top_rows,
       count(DISTINCT (shard_no, adj_qty, edittm, createtm, remark, spark_isonline)) AS distinct_top
FROM top GROUP BY ALL
HAVING count(DISTINCT (shard_no, adj_qty, edittm, createtm, remark, spark_isonline)) >= 2
