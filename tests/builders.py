"""Small input rows built by tests. Values are made up; the default indicator code and label are public ones."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from yearpanel.schemas import API_PAGE, FACT, OBSERVATION

T0 = datetime(2024, 1, 1, 0, 0, 0)
LABEL = "Unemployment, total (% of total labor force) (modeled ILO estimate)"


def obs(spark, rows):
    """rows: dicts with any of fetch_id, at (seconds), ind, code, name, cid,
    date, value, label."""
    out = []
    for i, r in enumerate(rows):
        out.append(
            (
                r.get("fetch_id", 1),
                T0 + timedelta(seconds=r.get("at", i)),
                (r.get("ind", "SL.UEM.TOTL.ZS"), r.get("label", LABEL)),
                (r.get("cid", "XX"), r.get("name", "Somewhere")),
                r.get("code", "AAA"),
                r.get("date", "2023"),
                r.get("value", 1.0),
                r.get("unit", ""),
                r.get("obs_status", ""),
                r.get("decimal", 1),
            )
        )
    return spark.createDataFrame(out, OBSERVATION)


def economies(spark, rows):
    """rows: (code, region) pairs, plus a blank row and an aggregate."""
    return spark.createDataFrame(
        [(f"Economy {c}", c, r, None, None) for c, r in rows],
        "economy string, code string, region string, income_group string, lending_category string",
    )


def facts(spark, rows):
    """rows: (indicator_id, year, code, value, region)."""
    return spark.createDataFrame(
        [(y, c, f"Name {c}", i, "label", v, r) for i, y, c, v, r in rows], FACT
    )


def page_body(records, meta=None, second=True):
    items = [meta or {"page": 1}]
    if second is not None:
        items.append(records)
    return json.dumps(items)


def record(code="AAA", date="2021", value=1.0, ind="NA.GDP", name="Somewhere"):
    return {
        "indicator": {"id": ind, "value": "Output"},
        "country": {"id": "XX", "value": name},
        "countryiso3code": code,
        "date": date,
        "value": value,
        "unit": "",
        "obs_status": "",
        "decimal": 0,
    }


def pages(spark, rows):
    """rows: (fetch_id, page, status, body[, seconds])."""
    out = []
    for r in rows:
        fetch_id, page, status, body = r[:4]
        at = r[4] if len(r) > 4 else page
        out.append((fetch_id, "NA.GDP", "2021:2021", page, status, T0 + timedelta(seconds=at), body))
    return spark.createDataFrame(out, API_PAGE)
