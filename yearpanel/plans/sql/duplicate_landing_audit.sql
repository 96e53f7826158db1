WITH d AS (SELECT *, count(*) AS c FROM observations GROUP BY ALL)
SELECT fetch_id, sum(c) AS rows, count(*) AS distinct_rows
FROM d GROUP BY fetch_id HAVING sum(c) > count(*)
