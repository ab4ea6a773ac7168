WITH m AS (
  SELECT row_number() OVER () AS ord, name,
         CASE WHEN lower(trim(key_cols)) IN ('', 'null') THEN [] ELSE list_filter(string_split(key_cols, ':'), lambda k: k <> '') END AS keys,
         CASE WHEN lower(trim(version_col)) IN ('', 'null') THEN NULL ELSE trim(version_col) END AS version_col,
         trim(mode) AS mode,
         CASE WHEN lower(trim(slice_col)) IN ('', 'null') THEN NULL ELSE trim(slice_col) END AS slice_col,
         lower_bound, upper_bound
  FROM load_manifest
),
pairs AS (
  SELECT DISTINCT f[1] AS schema_name, f[2] AS table_name
  FROM (SELECT list_filter(regexp_split_to_array(line, '[\s,]+'), lambda x: x <> '') AS f FROM archive_registry)
  WHERE len(f) >= 2
),
cols AS (SELECT table_name, column_name, data_type FROM information_schema.columns),
wanted AS (
  SELECT m.name, w.c, w.i FROM m, unnest(list_concat(m.keys, list_filter([m.version_col, m.slice_col], lambda x: x IS NOT NULL))) WITH ORDINALITY AS w(c, i)
),
timed AS (
  SELECT m.name, w.c, w.i FROM m, unnest(list_filter([m.version_col, m.slice_col], lambda x: x IS NOT NULL)) WITH ORDINALITY AS w(c, i)
),
checks AS (
  SELECT name, 'mode' AS check_name, mode IN ('1', '2', '3') AS passed, CASE WHEN mode IN ('1', '2', '3') THEN NULL ELSE mode END AS detail, ord, 1 AS k FROM m
  UNION ALL
  SELECT name, 'sources',
         detail IS NULL, detail, ord, 2
  FROM (
    SELECT name, ord,
           CASE WHEN mode IN ('1', '3') AND name || '_live' NOT IN (SELECT table_name FROM information_schema.tables) THEN name || '_live'
                WHEN mode IN ('2', '3') AND name || '_arch' NOT IN (SELECT table_name FROM information_schema.tables) THEN name || '_arch'
                WHEN mode IN ('2', '3') AND name NOT IN (SELECT table_name FROM pairs) THEN 'no archive schema registered for ' || name
           END AS detail
    FROM m)
  UNION ALL
  SELECT m.name, 'columns', bad.c IS NULL, bad.c, m.ord, 3
  FROM m LEFT JOIN (
    SELECT name, arg_min(c, i) AS c FROM wanted
    WHERE c NOT IN (SELECT column_name FROM cols WHERE cols.table_name = wanted.name || '_live') GROUP BY name
  ) bad ON bad.name = m.name
  UNION ALL
  SELECT m.name, 'types', bad.c IS NULL, bad.c, m.ord, 4
  FROM m LEFT JOIN (
    SELECT name, arg_min(c, i) AS c FROM timed
    WHERE c NOT IN (SELECT column_name FROM cols WHERE cols.table_name = timed.name || '_live'
                    AND (data_type LIKE 'TIMESTAMP%' OR data_type = 'DATE')) GROUP BY name
  ) bad ON bad.name = m.name
  UNION ALL
  SELECT name, 'bounds', detail IS NULL, detail, ord, 5
  FROM (
    SELECT name, ord,
           CASE WHEN slice_col IS NULL THEN NULL
                WHEN try_strptime(lower_bound, '%Y/%m/%d') IS NULL OR NOT regexp_matches(lower_bound, '^\d{4}/\d{1,2}/\d{1,2}$') THEN coalesce(lower_bound, '')
                WHEN try_strptime(upper_bound, '%Y/%m/%d') IS NULL OR NOT regexp_matches(upper_bound, '^\d{4}/\d{1,2}/\d{1,2}$') THEN coalesce(upper_bound, '')
           END AS detail
    FROM m)
)
SELECT name AS table_name, check_name, passed, detail FROM checks
