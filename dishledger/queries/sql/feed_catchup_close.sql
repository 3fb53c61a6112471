SELECT * FROM ledger_of_stored_facts__fed4
