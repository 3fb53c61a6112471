SELECT * FROM courier_ledger
JOIN pay_tiers ON coalesce(rate_avg, 5) >= from_rating AND coalesce(rate_avg, 5) < to_rating
