SELECT indicator.id AS indicator_id, indicator.value AS label, count(*) AS rows,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM observations GROUP BY 1, 2
