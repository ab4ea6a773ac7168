SELECT locno, bill_no, bill_type, shard_no, cancel_reason, operator, edittm, count(*) AS copies
FROM cancel_log_live GROUP BY ALL HAVING count(*) >= 2
