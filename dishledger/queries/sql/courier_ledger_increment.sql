SELECT * FROM load_courier_ledger__run2
