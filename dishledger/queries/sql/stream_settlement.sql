SELECT * EXCLUDE (restaurant_name) FROM settlement_report
