WITH s AS (
  SELECT pipeline_name, run_id, min(timestamp) AS started_at FROM run_ledger WHERE status = 'start' GROUP BY 1, 2
), c AS (
  SELECT pipeline_name, run_id, timestamp AS ended_at, status FROM run_ledger WHERE status IN ('success', 'fail')
  QUALIFY row_number() OVER (PARTITION BY pipeline_name, run_id ORDER BY timestamp, status) = 1
)
SELECT s.pipeline_name, s.run_id, s.started_at, c.ended_at, c.status,
       (epoch_us(c.ended_at) - epoch_us(s.started_at)) / 1000000.0 AS seconds
FROM s JOIN c USING (pipeline_name, run_id)
