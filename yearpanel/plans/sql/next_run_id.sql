WITH names AS (SELECT DISTINCT pipeline_name FROM run_ledger UNION SELECT 'monitor_new')
SELECT n.pipeline_name, CAST(coalesce(max(l.run_id), 0) + 1 AS INTEGER) AS next_run_id
FROM names n LEFT JOIN run_ledger l ON l.pipeline_name = n.pipeline_name
GROUP BY n.pipeline_name
