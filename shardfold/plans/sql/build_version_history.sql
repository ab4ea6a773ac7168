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
versions AS (
  SELECT *, coalesce(edittm, TIMESTAMP '2017-01-01 00:00:00') AS valid_from FROM head_stg
  QUALIFY row_number() OVER (PARTITION BY locno, owner_no, adj_no, valid_from ORDER BY spark_isonline DESC, shard_no DESC NULLS LAST, adj_type DESC NULLS LAST, status DESC NULLS LAST, creator DESC NULLS LAST, createtm DESC NULLS LAST, edittm DESC NULLS LAST, total_qty DESC NULLS LAST, comment DESC NULLS LAST) = 1
)
SELECT locno, owner_no, adj_no, shard_no, adj_type, status, creator, createtm, edittm, total_qty, comment, spark_isonline,
       valid_from, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM versions
WINDOW w AS (PARTITION BY locno, owner_no, adj_no ORDER BY valid_from)
