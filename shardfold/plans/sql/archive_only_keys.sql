WITH pairs AS (
  SELECT DISTINCT f[1] AS schema_name, f[2] AS table_name
  FROM (SELECT list_filter(regexp_split_to_array(line, '[\s,]+'), lambda x: x <> '') AS f FROM archive_registry)
  WHERE len(f) >= 2
)
SELECT 'adj_dtl' AS table_name, arch_schema, count(DISTINCT (locno, owner_no, stockadj_no, box_no, item_no, size_no)) AS keys, count(*) AS rows
FROM adj_dtl_arch a
WHERE arch_schema IN (SELECT schema_name FROM pairs WHERE table_name = 'adj_dtl')
  AND NOT EXISTS (SELECT 1 FROM adj_dtl_live l WHERE a.locno IS NOT DISTINCT FROM l.locno AND a.owner_no IS NOT DISTINCT FROM l.owner_no AND a.stockadj_no IS NOT DISTINCT FROM l.stockadj_no AND a.box_no IS NOT DISTINCT FROM l.box_no AND a.item_no IS NOT DISTINCT FROM l.item_no AND a.size_no IS NOT DISTINCT FROM l.size_no)
GROUP BY arch_schema
UNION ALL
SELECT 'adj_head' AS table_name, arch_schema, count(DISTINCT (locno, owner_no, adj_no)) AS keys, count(*) AS rows
FROM adj_head_arch a
WHERE arch_schema IN (SELECT schema_name FROM pairs WHERE table_name = 'adj_head')
  AND NOT EXISTS (SELECT 1 FROM adj_head_live l WHERE a.locno IS NOT DISTINCT FROM l.locno AND a.owner_no IS NOT DISTINCT FROM l.owner_no AND a.adj_no IS NOT DISTINCT FROM l.adj_no)
GROUP BY arch_schema
