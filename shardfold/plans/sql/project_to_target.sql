SELECT adj_no, locno, comment AS comment_, status, edittm FROM adj_head_live
