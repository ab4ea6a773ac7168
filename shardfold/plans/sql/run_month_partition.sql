SELECT team_no, '201907' AS partition_date FROM work_team_live
