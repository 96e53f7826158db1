SELECT indicator_id, max(year) AS incremental_value FROM indicator_facts GROUP BY indicator_id
