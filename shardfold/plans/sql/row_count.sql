SELECT count(*) AS rows,
       count(*) FILTER (WHERE edittm >= TIMESTAMP '2018-01-01 00:00:00' AND edittm < TIMESTAMP '2019-01-01 00:00:00') AS rows_in_range
FROM adj_dtl_live
