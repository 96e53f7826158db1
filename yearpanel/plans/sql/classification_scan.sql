SELECT code, region FROM economies
