SELECT adj_qty, adj_qty * 3 AS scaled FROM adj_dtl_live
