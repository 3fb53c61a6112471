SELECT source_table, loaded_at, payload, if(doc IS NULL, 'not_json', 'bad_field') AS reason
FROM payload_verdicts
WHERE NOT sound
