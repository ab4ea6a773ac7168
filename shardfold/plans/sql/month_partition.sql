SELECT stockadj_no, edittm, strftime(coalesce(edittm, TIMESTAMP '2017-01-01 00:00:00'), '%Y%m') AS partition_date FROM adj_dtl_arch
