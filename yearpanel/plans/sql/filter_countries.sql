SELECT * FROM observations
WHERE country.value IN (SELECT country_name FROM watchlist WHERE list_name = 'exports_watch')
