SELECT source_table, loaded_at, count(*) AS row_count, count(*) FILTER (NOT sound) AS broken_count,
    broken_count = 0 AS accepted, if(accepted, row_count, 0) AS rows_written
FROM payload_verdicts
GROUP BY source_table, loaded_at
