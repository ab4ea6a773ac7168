WITH pairs AS (
  SELECT DISTINCT f[1] AS schema_name, f[2] AS table_name
  FROM (SELECT list_filter(regexp_split_to_array(line, '[\s,]+'), lambda x: x <> '') AS f FROM archive_registry)
  WHERE len(f) >= 2
),
head_stg AS (
  SELECT *, '1' AS spark_isonline FROM adj_head_live
  UNION ALL BY NAME
  SELECT adj_no, locno, owner_no, edittm, status, CAST(total_qty AS DECIMAL(14,2)) AS total_qty, '0' AS spark_isonline
  FROM adj_head_arch
  WHERE arch_schema IN (SELECT schema_name FROM pairs WHERE table_name = 'adj_head')
),
dtl_stg AS (
  SELECT locno, owner_no, stockadj_no, box_no, item_no, size_no, adj_qty, edittm, '1' AS spark_isonline FROM adj_dtl_live
  UNION ALL
  SELECT locno, owner_no, stockadj_no, box_no, item_no, size_no, CAST(adj_qty AS INTEGER), edittm, '0' FROM adj_dtl_arch
  WHERE arch_schema IN (SELECT schema_name FROM pairs WHERE table_name = 'adj_dtl')
),
heads AS (SELECT locno, owner_no, adj_no AS bill_no, bool_or(spark_isonline = '1') AS live FROM head_stg GROUP BY ALL),
bills AS (
  SELECT locno, owner_no, stockadj_no AS bill_no, bool_or(spark_isonline = '1') AS live, count(DISTINCT (box_no, item_no, size_no)) AS lines
  FROM dtl_stg GROUP BY locno, owner_no, stockadj_no
)
SELECT locno, owner_no, bill_no, 'no_header' AS problem, lines, live FROM bills b
WHERE NOT EXISTS (SELECT 1 FROM heads h WHERE h.locno IS NOT DISTINCT FROM b.locno AND h.owner_no IS NOT DISTINCT FROM b.owner_no AND h.bill_no IS NOT DISTINCT FROM b.bill_no)
UNION ALL
SELECT locno, owner_no, bill_no, 'no_lines', 0, live FROM heads h
WHERE NOT EXISTS (SELECT 1 FROM bills b WHERE h.locno IS NOT DISTINCT FROM b.locno AND h.owner_no IS NOT DISTINCT FROM b.owner_no AND h.bill_no IS NOT DISTINCT FROM b.bill_no)
