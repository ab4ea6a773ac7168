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
dist AS (SELECT DISTINCT * FROM dtl_stg),
per AS (
  SELECT locno, owner_no, stockadj_no, box_no, item_no, size_no, count(*) AS rows, count(DISTINCT coalesce(edittm, TIMESTAMP '2017-01-01 00:00:00')) AS versions,
         count(*) FILTER (WHERE spark_isonline = '1') AS live_rows,
         count(*) FILTER (WHERE spark_isonline = '0') AS archive_rows
  FROM dtl_stg GROUP BY ALL
),
dper AS (SELECT locno, owner_no, stockadj_no, box_no, item_no, size_no, count(*) AS d FROM dist GROUP BY ALL)
SELECT p.locno, p.owner_no, p.stockadj_no, p.box_no, p.item_no, p.size_no, rows, versions, live_rows, archive_rows,
       rows - d AS exact_copies
FROM per p JOIN dper q ON p.locno IS NOT DISTINCT FROM q.locno AND p.owner_no IS NOT DISTINCT FROM q.owner_no
  AND p.stockadj_no IS NOT DISTINCT FROM q.stockadj_no AND p.box_no IS NOT DISTINCT FROM q.box_no
  AND p.item_no IS NOT DISTINCT FROM q.item_no AND p.size_no IS NOT DISTINCT FROM q.size_no
WHERE rows > 1
