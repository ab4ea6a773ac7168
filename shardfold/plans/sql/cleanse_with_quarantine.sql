WITH pairs AS (
  SELECT DISTINCT f[1] AS schema_name, f[2] AS table_name
  FROM (SELECT list_filter(regexp_split_to_array(line, '[\s,]+'), lambda x: x <> '') AS f FROM archive_registry)
  WHERE len(f) >= 2
),
staged AS (
  SELECT 'adj_head' AS table_name, [locno, owner_no, adj_no] AS k, edittm FROM adj_head_live
  UNION ALL SELECT 'adj_head', [locno, owner_no, adj_no], edittm FROM adj_head_arch
  WHERE arch_schema IN (SELECT schema_name FROM pairs WHERE table_name = 'adj_head')
  UNION ALL SELECT 'adj_dtl', [locno, owner_no, stockadj_no, box_no, item_no, size_no], edittm FROM adj_dtl_live
  UNION ALL SELECT 'adj_dtl', [locno, owner_no, stockadj_no, box_no, item_no, size_no], edittm FROM adj_dtl_arch
  WHERE arch_schema IN (SELECT schema_name FROM pairs WHERE table_name = 'adj_dtl')
  UNION ALL SELECT 'cancel_log', NULL, edittm FROM cancel_log_live
),
judged AS (
  SELECT *, CASE WHEN edittm > TIMESTAMP '2019-07-02 03:00:00' THEN 'future' WHEN edittm <= TIMESTAMP '1970-01-01 00:00:00' THEN 'early' ELSE 'ok' END AS reason
  FROM staged
),
keyed AS (
  SELECT table_name, k, bool_or(reason = 'ok') AS kept, bool_or(reason = 'future') AS future FROM judged WHERE k IS NOT NULL GROUP BY table_name, k
),
keys AS (
  SELECT table_name, count(*) FILTER (kept) AS ods_rows, count(*) FILTER (kept AND future) AS corrected_keys, count(*) FILTER (NOT kept) AS lost_keys
  FROM keyed GROUP BY table_name
)
SELECT j.table_name, count(*) AS staged_rows, count(*) FILTER (reason = 'future') AS future_rows, count(*) FILTER (reason = 'early') AS early_rows,
       coalesce(any_value(ods_rows), count(*) FILTER (reason = 'ok')) AS ods_rows, any_value(corrected_keys) AS corrected_keys, any_value(lost_keys) AS lost_keys
FROM judged j LEFT JOIN keys USING (table_name) GROUP BY j.table_name
