"""Run one named query from the command line and write its rows as Parquet.

    python -m yearpanel plans.ranked:gdp_ranked /data/panel /data/out/gdp_ranked

The query is a function ``(spark, folder) -> DataFrame`` named by its module
under ``yearpanel`` and its function name. The session is whatever
``spark-submit`` or the environment provides (``build_session`` defaults).
"""

from __future__ import annotations

import argparse
import importlib

from yearpanel.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="yearpanel")
    parser.add_argument("query", help="module:function under yearpanel, e.g. plans.reports:year_gaps")
    parser.add_argument("tables", help="folder holding the landed tables as <name>.parquet")
    parser.add_argument("out", help="where to write the result (Parquet, replaced)")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.query.partition(":")
    query = getattr(importlib.import_module(f"yearpanel.{module_name}"), func_name)
    spark = build_session()
    query(spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
