SELECT *, 'A' AS "case" FROM cancel_log_live
WHERE edittm >= TIMESTAMP '2018-01-01 00:00:00' AND edittm < TIMESTAMP '2019-01-01 00:00:00'
UNION ALL
SELECT *, 'B' FROM cancel_log_live
