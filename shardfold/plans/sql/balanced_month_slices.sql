WITH RECURSIVE months AS (
  SELECT i AS idx, strftime(DATE '2016-01-01' + to_months(i), '%Y%m') AS month FROM range(0, 42) t(i)
),
per AS (
  SELECT strftime(edittm, '%Y%m') AS month, count(*) AS rows FROM adj_dtl_live
  WHERE edittm >= TIMESTAMP '2016-01-01 00:00:00' AND edittm < TIMESTAMP '2019-07-01 00:00:00' GROUP BY 1
),
filled AS (SELECT m.idx, m.month, coalesce(p.rows, 0) AS rows FROM months m LEFT JOIN per p USING (month)),
budget AS (SELECT CAST(ceil(sum(rows) / 10.0) AS BIGINT) AS c FROM filled),
walk AS (
  SELECT idx, month, rows, 0 AS slice, rows AS total FROM filled WHERE idx = 0
  UNION ALL
  SELECT f.idx, f.month, f.rows,
         CASE WHEN w.total + f.rows <= (SELECT c FROM budget) THEN w.slice ELSE w.slice + 1 END,
         CASE WHEN w.total + f.rows <= (SELECT c FROM budget) THEN w.total + f.rows ELSE f.rows END
  FROM walk w JOIN filled f ON f.idx = w.idx + 1
)
SELECT CAST(slice AS INTEGER) AS slice, min(month) AS first_month, max(month) AS last_month, CAST(sum(rows) AS BIGINT) AS rows
FROM walk GROUP BY slice
