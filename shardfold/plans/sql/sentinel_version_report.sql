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
dtl_latest AS (
  SELECT * FROM dtl_stg
  QUALIFY row_number() OVER (PARTITION BY locno, owner_no, stockadj_no, box_no, item_no, size_no ORDER BY coalesce(edittm, TIMESTAMP '2017-01-01 00:00:00') DESC, spark_isonline DESC, shard_no DESC NULLS LAST, adj_qty DESC NULLS LAST, edittm DESC NULLS LAST, createtm DESC NULLS LAST, remark DESC NULLS LAST) = 1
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
),
head_latest AS (
  SELECT * FROM head_stg
  QUALIFY row_number() OVER (PARTITION BY locno, owner_no, adj_no ORDER BY coalesce(edittm, TIMESTAMP '2017-01-01 00:00:00') DESC, spark_isonline DESC, shard_no DESC NULLS LAST, adj_type DESC NULLS LAST, status DESC NULLS LAST, creator DESC NULLS LAST, createtm DESC NULLS LAST, edittm DESC NULLS LAST, total_qty DESC NULLS LAST, comment DESC NULLS LAST) = 1
),
cancel_stg AS (SELECT *, '1' AS spark_isonline FROM cancel_log_live)
SELECT 'adj_dtl' AS table_name, 'live' AS source, TIMESTAMP '1900-01-01 00:00:00' AS sentinel,
       (SELECT count(*) FROM dtl_stg WHERE spark_isonline = '1' AND edittm = TIMESTAMP '1900-01-01 00:00:00') AS rows,
       (SELECT count(*) FROM dtl_latest WHERE spark_isonline = '1' AND edittm = TIMESTAMP '1900-01-01 00:00:00') AS kept_rows
UNION ALL
SELECT 'adj_dtl' AS table_name, 'live' AS source, TIMESTAMP '1970-01-01 00:00:00' AS sentinel,
       (SELECT count(*) FROM dtl_stg WHERE spark_isonline = '1' AND edittm = TIMESTAMP '1970-01-01 00:00:00') AS rows,
       (SELECT count(*) FROM dtl_latest WHERE spark_isonline = '1' AND edittm = TIMESTAMP '1970-01-01 00:00:00') AS kept_rows
UNION ALL
SELECT 'adj_dtl' AS table_name, 'live' AS source, TIMESTAMP '2099-12-31 00:00:00' AS sentinel,
       (SELECT count(*) FROM dtl_stg WHERE spark_isonline = '1' AND edittm = TIMESTAMP '2099-12-31 00:00:00') AS rows,
       (SELECT count(*) FROM dtl_latest WHERE spark_isonline = '1' AND edittm = TIMESTAMP '2099-12-31 00:00:00') AS kept_rows
UNION ALL
SELECT 'adj_dtl' AS table_name, 'archive' AS source, TIMESTAMP '1900-01-01 00:00:00' AS sentinel,
       (SELECT count(*) FROM dtl_stg WHERE spark_isonline = '0' AND edittm = TIMESTAMP '1900-01-01 00:00:00') AS rows,
       (SELECT count(*) FROM dtl_latest WHERE spark_isonline = '0' AND edittm = TIMESTAMP '1900-01-01 00:00:00') AS kept_rows
UNION ALL
SELECT 'adj_dtl' AS table_name, 'archive' AS source, TIMESTAMP '1970-01-01 00:00:00' AS sentinel,
       (SELECT count(*) FROM dtl_stg WHERE spark_isonline = '0' AND edittm = TIMESTAMP '1970-01-01 00:00:00') AS rows,
       (SELECT count(*) FROM dtl_latest WHERE spark_isonline = '0' AND edittm = TIMESTAMP '1970-01-01 00:00:00') AS kept_rows
UNION ALL
SELECT 'adj_dtl' AS table_name, 'archive' AS source, TIMESTAMP '2099-12-31 00:00:00' AS sentinel,
       (SELECT count(*) FROM dtl_stg WHERE spark_isonline = '0' AND edittm = TIMESTAMP '2099-12-31 00:00:00') AS rows,
       (SELECT count(*) FROM dtl_latest WHERE spark_isonline = '0' AND edittm = TIMESTAMP '2099-12-31 00:00:00') AS kept_rows
UNION ALL
SELECT 'adj_head' AS table_name, 'live' AS source, TIMESTAMP '1900-01-01 00:00:00' AS sentinel,
       (SELECT count(*) FROM head_stg WHERE spark_isonline = '1' AND edittm = TIMESTAMP '1900-01-01 00:00:00') AS rows,
       (SELECT count(*) FROM head_latest WHERE spark_isonline = '1' AND edittm = TIMESTAMP '1900-01-01 00:00:00') AS kept_rows
UNION ALL
SELECT 'adj_head' AS table_name, 'live' AS source, TIMESTAMP '1970-01-01 00:00:00' AS sentinel,
       (SELECT count(*) FROM head_stg WHERE spark_isonline = '1' AND edittm = TIMESTAMP '1970-01-01 00:00:00') AS rows,
       (SELECT count(*) FROM head_latest WHERE spark_isonline = '1' AND edittm = TIMESTAMP '1970-01-01 00:00:00') AS kept_rows
UNION ALL
SELECT 'adj_head' AS table_name, 'live' AS source, TIMESTAMP '2099-12-31 00:00:00' AS sentinel,
       (SELECT count(*) FROM head_stg WHERE spark_isonline = '1' AND edittm = TIMESTAMP '2099-12-31 00:00:00') AS rows,
       (SELECT count(*) FROM head_latest WHERE spark_isonline = '1' AND edittm = TIMESTAMP '2099-12-31 00:00:00') AS kept_rows
UNION ALL
SELECT 'adj_head' AS table_name, 'archive' AS source, TIMESTAMP '1900-01-01 00:00:00' AS sentinel,
       (SELECT count(*) FROM head_stg WHERE spark_isonline = '0' AND edittm = TIMESTAMP '1900-01-01 00:00:00') AS rows,
       (SELECT count(*) FROM head_latest WHERE spark_isonline = '0' AND edittm = TIMESTAMP '1900-01-01 00:00:00') AS kept_rows
UNION ALL
SELECT 'adj_head' AS table_name, 'archive' AS source, TIMESTAMP '1970-01-01 00:00:00' AS sentinel,
       (SELECT count(*) FROM head_stg WHERE spark_isonline = '0' AND edittm = TIMESTAMP '1970-01-01 00:00:00') AS rows,
       (SELECT count(*) FROM head_latest WHERE spark_isonline = '0' AND edittm = TIMESTAMP '1970-01-01 00:00:00') AS kept_rows
UNION ALL
SELECT 'adj_head' AS table_name, 'archive' AS source, TIMESTAMP '2099-12-31 00:00:00' AS sentinel,
       (SELECT count(*) FROM head_stg WHERE spark_isonline = '0' AND edittm = TIMESTAMP '2099-12-31 00:00:00') AS rows,
       (SELECT count(*) FROM head_latest WHERE spark_isonline = '0' AND edittm = TIMESTAMP '2099-12-31 00:00:00') AS kept_rows
UNION ALL
SELECT 'cancel_log' AS table_name, 'live' AS source, TIMESTAMP '1900-01-01 00:00:00' AS sentinel,
       (SELECT count(*) FROM cancel_stg WHERE spark_isonline = '1' AND edittm = TIMESTAMP '1900-01-01 00:00:00') AS rows,
       (SELECT count(*) FROM cancel_stg WHERE spark_isonline = '1' AND edittm = TIMESTAMP '1900-01-01 00:00:00') AS kept_rows
UNION ALL
SELECT 'cancel_log' AS table_name, 'live' AS source, TIMESTAMP '1970-01-01 00:00:00' AS sentinel,
       (SELECT count(*) FROM cancel_stg WHERE spark_isonline = '1' AND edittm = TIMESTAMP '1970-01-01 00:00:00') AS rows,
       (SELECT count(*) FROM cancel_stg WHERE spark_isonline = '1' AND edittm = TIMESTAMP '1970-01-01 00:00:00') AS kept_rows
UNION ALL
SELECT 'cancel_log' AS table_name, 'live' AS source, TIMESTAMP '2099-12-31 00:00:00' AS sentinel,
       (SELECT count(*) FROM cancel_stg WHERE spark_isonline = '1' AND edittm = TIMESTAMP '2099-12-31 00:00:00') AS rows,
       (SELECT count(*) FROM cancel_stg WHERE spark_isonline = '1' AND edittm = TIMESTAMP '2099-12-31 00:00:00') AS kept_rows
