SELECT * FROM load_settlement_report__run2
