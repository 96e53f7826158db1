"""yearpanel: a Spark-native engine for yearly, country-level indicator panels.

It ingests paged JSON feed answers, cleans the observations, attaches each
country's region, loads them into keyed fact tables (insert, upsert or
overwrite), and publishes ranked tables with yearly and regional means and
ranks. Every run is recorded in an append-only ledger.

Subpackages:

* ``sources``   -- reading landed tables, feed pages, the classification and SQL.
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- DataFrame -> DataFrame transforms (cleaning, ranking, reports).
* ``plans``     -- jobs with side effects: the fact store, ledger and refresh runs.
* ``streaming`` -- Structured Streaming versions of page decoding and refresh.
"""

__version__ = "0.1.0"
