SELECT stockadj_no, edittm,
       CAST(CASE WHEN edittm IS NULL OR edittm <= TIMESTAMP '1970-01-01 00:00:00' OR edittm > TIMESTAMP '2019-03-01 00:00:00' THEN NULL
                 WHEN edittm <= TIMESTAMP '2019-01-01 00:00:00' THEN 0
                 WHEN edittm <= TIMESTAMP '2019-02-01 00:00:00' THEN 1
                 ELSE 2 END AS INTEGER) AS slice
FROM adj_dtl_live
