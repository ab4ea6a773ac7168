SELECT * FROM load_manifest WHERE name NOT IN (SELECT table_name FROM cleanse_ledger WHERE run_date = DATE '2019-07-02')
