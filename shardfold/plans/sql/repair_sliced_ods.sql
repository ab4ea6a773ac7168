WITH pairs AS (
  SELECT DISTINCT f[1] AS schema_name, f[2] AS table_name
  FROM (SELECT list_filter(regexp_split_to_array(line, '[\s,]+'), lambda x: x <> '') AS f FROM archive_registry)
  WHERE len(f) >= 2),
bounds AS (
  SELECT strptime(lower_bound, '%Y/%m/%d') AS low, strptime(upper_bound, '%Y/%m/%d') AS high FROM load_manifest WHERE name = 'adj_dtl'),
slices AS (
  SELECT low + to_months(greatest(0, (year(high) * 12 + month(high) - year(low) * 12 - month(low))::INTEGER)) AS last FROM bounds),
staging AS (
  SELECT locno, owner_no, stockadj_no, box_no, item_no, size_no, edittm, 1 AS live FROM adj_dtl_live
  UNION ALL
  SELECT locno, owner_no, stockadj_no, box_no, item_no, size_no, edittm, 0 FROM adj_dtl_arch
  WHERE arch_schema IN (SELECT schema_name FROM pairs WHERE table_name = 'adj_dtl')),
versions AS (
  SELECT * EXCLUDE (edittm), (coalesce(edittm, TIMESTAMP '2017-01-01'), live) AS version,
         coalesce(edittm > TIMESTAMP '1970-01-01' AND edittm <= (SELECT last FROM slices), false) AS covered
  FROM staging),
per_key AS (
  SELECT locno, owner_no, stockadj_no, box_no, item_no, size_no, max(version) FILTER (covered) AS old, max(version) AS new
  FROM versions GROUP BY ALL)
SELECT locno, owner_no, stockadj_no, box_no, item_no, size_no, CASE WHEN old IS NULL THEN 'missing' ELSE 'stale' END AS problem,
       old[1] AS old_version, new[1] AS new_version
FROM per_key WHERE old IS NULL OR new > old
