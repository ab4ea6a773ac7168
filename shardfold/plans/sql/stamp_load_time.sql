SELECT bill_no, edittm, '2019-07-02 03:00:00' AS ods_update_time FROM cancel_log_live
