"""Licence scans by canonical digest.

A text is brought into a canonical form: lower case, equivalent spellings unified,
copyright lines removed, punctuation and white space reduced to single spaces. Two
texts that differ only in those respects have the same digest. The digest of each
whole text is joined with the digests of known licences. Single lines are looked up
the same way among short licence notices. Grants within longer lines or over several
("under the terms of the ... License") are found by the licence's name, and SPDX lines
give their identifiers. All steps are built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearpanel.llm.tables import if_small
from yearpanel.sources.tables import table_path

#: Spellings that licence texts use for the same word.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "acknowledgement": "acknowledgment",
    "merchantibility": "merchantability",
    "non-infringement": "noninfringement",
    "per cent": "percent",
    "organisation": "organization",
    "authorisation": "authorization",
    "favour": "favor",
    "honour": "honor",
    "fulfil": "fulfill",
    "copyright owner": "copyright holder",
    "https": "http",
}
#: One-line notices by which documents name their licence.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-2.0", "GPLv2"),
    ("GPL-3.0", "GPLv3"),
    *((name, line) for name in ("MIT", "Apache-2.0", "BSD-3-Clause") for line in (f"License: {name}", f"{name}-licensed")),
    *((f"GPL-{v}.0", line) for v in (2, 3) for line in (f"License: GPLv{v}", f"License: GPL-{v}.0")),
)


def _license_names() -> dict[str, str]:
    """Names of licences in canonical form, as they follow "under the", and their ids."""
    names = {
        "mit license": "MIT", "expat license": "MIT", "isc license": "ISC", "zlib license": "Zlib",
        "bsd 2 clause license": "BSD-2-Clause", "simplified bsd license": "BSD-2-Clause",
        "bsd 3 clause license": "BSD-3-Clause", "new bsd license": "BSD-3-Clause", "modified bsd license": "BSD-3-Clause",
        "apache license version 2 0": "Apache-2.0", "apache license 2 0": "Apache-2.0", "apache 2 0 license": "Apache-2.0",
        "cc0 1 0": "CC0-1.0", "creative commons zero": "CC0-1.0",
    }
    for version in ("1.1", "2.0"):
        number = version.replace(".", " ")
        for name in ("mozilla public license version", "mozilla public license v", "mozilla public license", "mpl"):
            names[f"{name} {number}"] = f"MPL-{version}"
    published = " as published by the free software foundation"
    for family, short, versions in (
        ("general public license", "GPL", ("1.0", "2.0", "3.0")),
        ("library general public license", "LGPL", ("2.0",)),
        ("lesser general public license", "LGPL", ("2.1", "3.0")),
        ("affero general public license", "AGPL", ("3.0",)),
    ):
        for version in versions:
            number = version.removesuffix(".0").replace(".", " ")
            plain = [f"{start}{family} {v}{number}" for start in ("gnu ", "") for v in ("version ", "v", "")]
            plain += [f"{start}{short.lower()} {v}{number}" for start in ("gnu ", "") for v in ("version ", "v", "")]
            plain += [f"gnu {family}{published} {v} {number}" for v in ("version", "either version")]
            for name in plain:
                names[name] = f"{short}-{version}"
                for later in (" or later", " or any later version", " of the license or at your option any later version"):
                    names[name + later] = f"{short}-{version}-or-later"
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        number = version.replace(".", " ")
        for short, long in (
            ("by", "attribution"), ("by sa", "attribution sharealike"), ("by nc", "attribution noncommercial"),
            ("by nd", "attribution noderivatives"), ("by nc sa", "attribution noncommercial sharealike"),
            ("by nc nd", "attribution noncommercial noderivatives"),
        ):
            for name in (f"cc {short}", f"creative commons {long}", f"creative commons {long} license"):
                names[f"{name} {number}"] = f"CC-{short.upper().replace(' ', '-')}-{version}"
    return names


NAMES = _license_names()
_GRANT = (
    r"\bunder (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?("
    + "|".join(sorted(NAMES, key=len, reverse=True))
    + r")(?![\p{L}\p{N}]| [0-9]+\b)"
)
_SPDX = r"(?i)SPDX-License-Identifier:[ \t]*([^\n*]*)"


#: Lines that say who holds the copyright: with a sign or a year, or the usual closing words.
_COPYRIGHT = (
    r"(?m)^[^\p{L}\p{N}\n©]*(?:copyright\b[^\n]*(?:\(c\)|©|\b[0-9]{4}\b)|\(c\)|©|all rights reserved)[^\n]*$"
)


def canonical_lines(text: Column) -> Column:
    """Canonical form with line breaks kept and empty lines removed."""
    out = F.lower(F.coalesce(text, F.lit("")))
    out = F.regexp_replace(out, _COPYRIGHT, "")
    words = "|".join(sorted(SPELLINGS, key=len, reverse=True))
    unified = out
    for old, new in SPELLINGS.items():
        unified = F.regexp_replace(unified, rf"\b{old}\b", new)
    out = F.when(out.rlike(rf"\b(?:{words})\b"), unified).otherwise(out)
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    return F.trim(F.regexp_replace(out, r" ?\n[ \n]*", "\n"), F.lit(" \n"))


def _digest(canonical: Column) -> Column:
    return F.sha2(F.encode(canonical, "UTF-8"), 256)


def _whole(lines: Column) -> Column:
    return F.translate(lines, "\n", " ")


def known_licenses(spark: SparkSession) -> DataFrame:
    """Licence texts that come with the library: ``license_id``, ``text``."""
    files = sorted((f for f in resources.files(__package__).joinpath("licenses").iterdir()), key=lambda f: f.name)
    return spark.createDataFrame(
        [(f.name.removesuffix(".txt").split("~")[0], f.read_text(encoding="utf-8")) for f in files if f.name.endswith(".txt")],
        "license_id string, text string",
    )


def common_forms(licenses: DataFrame) -> DataFrame:
    """The forms in which licences are passed on: as they are, without the advice on how to
    apply them that follows their terms, without their title, and with usual other titles,
    such as "The MIT License (MIT)" for "MIT License"."""
    text = F.col("text")
    terms = F.regexp_extract(text, r"(?s)\A(.*?)\s*END OF TERMS AND CONDITIONS", 1)
    title = F.regexp_extract(text, r"\A\s*([^\n]* License)[ \t]*\n", 1)
    rest = F.regexp_replace(text, r"\A\s*[^\n]* License[ \t]*\n", "")
    named = F.concat(title, F.lit(" ("), F.col("license_id"), F.lit(")\n"), rest)
    forms = F.concat(
        F.array(text),
        F.when(terms != "", F.array(terms, F.concat(terms, F.lit("\nEND OF TERMS AND CONDITIONS")))).otherwise(F.array()),
        F.when(title != "", F.array(rest, named, F.concat(F.lit("The "), F.ltrim(text)), F.concat(F.lit("The "), named))).otherwise(F.array()),
    )
    return licenses.select("license_id", F.explode(forms).alias("text"))


def scan(docs: DataFrame, licenses: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """Licences that texts are, and licences that single lines of them name.

    ``docs`` has ``doc_id`` and ``text``; ``licenses`` has ``license_id`` and
    ``text``; other columns are ignored. ``notices`` lists (license id, line). Returns one row per row of ``docs``:
    ``doc_id``, ``digest`` of the canonical text (null if nothing is left of it),
    ``license_id`` of the licence that has that digest in one of its common forms, or null, and ``noticed``, the sorted
    licences that notices, grants and SPDX lines name. Null and empty texts match nothing. When licences share a
    digest the smallest id is given.
    """

    def known(table: DataFrame) -> DataFrame:
        digests = table.select("license_id", _digest(_whole(canonical_lines(F.col("text")))).alias("known"))
        return digests.groupBy("known").agg(F.min("license_id").alias("license_id"))

    spark = docs.sparkSession
    listed = known(spark.createDataFrame(list(notices), "license_id string, text string")).collect()
    notice = F.create_map(*[F.lit(x) for row in listed for x in (row.known, row.license_id)])
    granted = F.create_map(*[F.lit(x) for pair in NAMES.items() for x in pair])
    tags = F.flatten(
        F.transform(F.regexp_extract_all("text", F.lit(_SPDX)), lambda x: F.split(F.regexp_replace(x, r"(?i)\s+with\s+[^\s()]+|\b(?:and|or)\s", " "), r"[\s()]+"))
    )
    tags = F.filter(tags, lambda x: x.rlike(r"^[A-Za-z0-9][A-Za-z0-9.+-]*[0-9A-Za-z+]$"))
    tags = F.when(F.col("text").contains("SPDX"), tags).otherwise(F.array().cast("array<string>"))
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"), tags.alias("tags"))
    named = F.transform(F.split("lines", "\n"), lambda line: F.element_at(notice, _digest(line)))
    grants = F.transform(F.regexp_extract_all(_whole(F.col("lines")), F.lit(_GRANT)), lambda name: F.element_at(granted, name))
    looked_up = lines.select(
        "doc_id",
        F.when(F.col("lines") != "", _digest(_whole(F.col("lines")))).alias("digest"),
        F.array_sort(F.array_distinct(F.array_compact(F.concat(named, grants, "tags")))).alias("noticed"),
    )
    licenses = known(common_forms(licenses))
    return looked_up.join(if_small(licenses), F.col("digest") == F.col("known"), "left").select(
        "doc_id", "digest", "license_id", "noticed"
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences of all documents."""
    return scan(spark.read.parquet(table_path(root, "documents")), known_licenses(spark))
