SELECT n.* REPLACE (if(o.courier_id IS NULL, n.courier_name, o.courier_name) AS courier_name),
    o.courier_reward_sum AS previous_reward_sum,
    if(o.courier_id IS NULL, 'inserted', 'updated') AS action
FROM ledger_of_stored_facts__now n
LEFT JOIN load_courier_ledger__before o USING (courier_id, settlement_year, settlement_month)
