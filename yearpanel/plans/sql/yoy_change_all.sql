SELECT c.indicator_id, c.country_code, c.year, c.value, p.value AS prev_value, c.value - p.value AS change
FROM indicator_facts c
JOIN indicator_facts p ON p.indicator_id = c.indicator_id AND p.country_code = c.country_code AND p.year = c.year - 1
