WITH slices AS (
  SELECT i AS slice,
         CASE WHEN i = 0 THEN TIMESTAMP '1970-01-01 00:00:00' ELSE CAST(DATE '2017-01-01' + to_months(i - 1) AS TIMESTAMP) END AS slice_start,
         CAST(DATE '2017-01-01' + to_months(i) AS TIMESTAMP) AS slice_end
  FROM range(0, 30) t(i)
),
labelled AS (
  SELECT (SELECT s.slice FROM slices s WHERE d.edittm > s.slice_start AND d.edittm <= s.slice_end) AS slice FROM adj_dtl_live d
),
per AS (SELECT slice, count(*) AS rows FROM labelled GROUP BY slice),
framed AS (
  SELECT s.slice, s.slice_start, s.slice_end FROM slices s
  UNION ALL SELECT NULL, NULL, NULL
)
SELECT CAST(f.slice AS INTEGER) AS slice, f.slice_start, f.slice_end, coalesce(p.rows, 0) AS rows,
       coalesce(p.rows, 0) / (SELECT count(*) FROM adj_dtl_live)::DOUBLE AS share
FROM framed f LEFT JOIN per p ON f.slice IS NOT DISTINCT FROM p.slice
