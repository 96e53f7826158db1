SELECT year, country_code, country_name, indicator_id, indicator_value, value, region
FROM indicator_facts WHERE region <> 'nan'
