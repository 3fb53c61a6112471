SELECT * EXCLUDE (courier_name) FROM courier_ledger
