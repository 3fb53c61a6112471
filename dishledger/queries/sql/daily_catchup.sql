SELECT * EXCLUDE (action, cursor_ts) FROM load_settlement_report__day4
