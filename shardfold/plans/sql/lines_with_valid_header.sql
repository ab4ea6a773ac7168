WITH pairs AS (
  SELECT DISTINCT f[1] AS schema_name, f[2] AS table_name
  FROM (SELECT list_filter(regexp_split_to_array(line, '[\s,]+'), lambda x: x <> '') AS f FROM archive_registry)
  WHERE len(f) >= 2
),
heads AS (
  SELECT locno, owner_no, adj_no, status, coalesce(edittm, TIMESTAMP '2017-01-01 00:00:00') AS v, '1' AS origin FROM adj_head_live
  UNION ALL
  SELECT locno, owner_no, adj_no, status, coalesce(edittm, TIMESTAMP '2017-01-01 00:00:00'), '0' FROM adj_head_arch
  WHERE arch_schema IN (SELECT schema_name FROM pairs WHERE table_name = 'adj_head')
),
staged AS (
  SELECT locno, owner_no, stockadj_no, box_no, item_no, size_no, adj_qty, edittm, '1' AS spark_isonline FROM adj_dtl_live
  UNION ALL
  SELECT locno, owner_no, stockadj_no, box_no, item_no, size_no, CAST(adj_qty AS INTEGER), edittm, '0' FROM adj_dtl_arch
  WHERE arch_schema IN (SELECT schema_name FROM pairs WHERE table_name = 'adj_dtl')
),
lines AS MATERIALIZED (SELECT *, coalesce(edittm, TIMESTAMP '2017-01-01 00:00:00') AS v, row_number() OVER () AS id FROM staged),
matched AS (
  SELECT l.*, h.v AS header_v, h.status, h.adj_no FROM lines l
  LEFT JOIN heads h ON h.locno = l.locno AND h.owner_no IS NOT DISTINCT FROM l.owner_no AND h.adj_no = l.stockadj_no
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY coalesce(h.v <= l.v, false) DESC, h.v DESC, h.origin DESC, h.status DESC NULLS LAST) = 1
)
SELECT locno, owner_no, stockadj_no, box_no, item_no, size_no, adj_qty, edittm, spark_isonline,
       CASE WHEN header_v <= v THEN 'valid' WHEN adj_no IS NOT NULL THEN 'later' ELSE 'missing' END AS header,
       CASE WHEN header_v <= v THEN header_v END AS header_from, CASE WHEN header_v <= v THEN status END AS header_status
FROM matched
