SELECT * FROM courier_ledger WHERE settlement_year = 2024 AND settlement_month = 4
