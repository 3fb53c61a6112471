SELECT DISTINCT md5(length(ts::VARCHAR) || ':' || ts::VARCHAR) AS id, ts,
    year(ts)::INTEGER AS year, month(ts)::INTEGER AS month
FROM finished_versions
WHERE update_ts IS NOT NULL AND ts IS NOT NULL
