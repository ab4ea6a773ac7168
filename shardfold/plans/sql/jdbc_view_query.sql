SELECT count(*) FILTER (WHERE edittm > TIMESTAMP '2019-01-01 00:00:00') AS since_strict,
       count(*) FILTER (WHERE edittm >= TIMESTAMP '2019-01-01 00:00:00') AS since_inclusive
FROM cancel_log_live
