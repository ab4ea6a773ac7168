SELECT adj_no, shard_no, edittm, edittm > TIMESTAMP '2019-01-01 12:00:00' AS strict
FROM adj_head_live WHERE edittm >= TIMESTAMP '2019-01-01 12:00:00'
