WITH runs AS (
  SELECT pipeline_name, run_id,
         bool_or(status = 'start') AS s, bool_or(status = 'success') AS ok, bool_or(status = 'fail') AS bad
  FROM run_ledger GROUP BY 1, 2
), d AS (
  SELECT pipeline_name, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM run_ledger) x GROUP BY 1
), t AS (
  SELECT pipeline_name, count(*) AS total_rows, min(timestamp) AS first_at, max(timestamp) AS last_at FROM run_ledger GROUP BY 1
)
SELECT r.pipeline_name, count(*) AS runs,
       count(*) FILTER (WHERE ok) AS succeeded, count(*) FILTER (WHERE bad) AS failed,
       count(*) FILTER (WHERE s AND NOT ok AND NOT bad) AS unfinished,
       max(t.total_rows) - max(d.distinct_rows) AS repeated_rows,
       max(t.first_at) AS first_at, max(t.last_at) AS last_at
FROM runs r JOIN d USING (pipeline_name) JOIN t USING (pipeline_name)
GROUP BY r.pipeline_name
