SELECT region, count(*) AS n FROM indicator_facts WHERE indicator_id = 'NA.GDP.CUR.USD' GROUP BY region
