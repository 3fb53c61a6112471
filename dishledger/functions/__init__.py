"""Column expressions for JSON parsing, money, timestamps, keys and the payout tariff."""
