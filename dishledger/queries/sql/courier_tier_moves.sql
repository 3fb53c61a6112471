SELECT n.courier_id, n.settlement_year, n.settlement_month, n.tier, o.tier AS previous_tier,
    CASE sign(n.tier - o.tier) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'same'
        ELSE 'new' END
        AS move,
    if(n.courier_reward_sum IS NULL, NULL, rank() OVER (
        PARTITION BY n.settlement_year, n.settlement_month
        ORDER BY n.courier_reward_sum DESC NULLS LAST)) AS reward_rank
FROM tiered_ledger n
LEFT JOIN tiered_ledger o ON o.courier_id = n.courier_id
    AND 12 * o.settlement_year + o.settlement_month + 1
        = 12 * n.settlement_year + n.settlement_month
