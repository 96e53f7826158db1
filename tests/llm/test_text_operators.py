"""Fingerprints, decontamination, chat formatting and licence scans on small rows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from yearpanel.llm import chat_format, decontaminate, license_scan, winnow

WORDS = [f"word{i}" for i in range(400)]


def text_of(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_fingerprints_keep_shared_passages_and_equal_texts(spark):
    rng = random.Random(1)
    passage = text_of(rng, winnow.GRAM + winnow.WINDOW - 1)
    texts = [f"{text_of(rng, 40)} {passage} {text_of(rng, 30)}", f"{passage} {text_of(rng, 9)}", "", None, "a b", "a b"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = [r.e for r in rows.select("i", winnow.fingerprint(F.col("text")).alias("e")).orderBy("i").collect()]
    hashes = [{x >> winnow.POSITION_BITS for x in e} for e in got]
    assert hashes[0] & hashes[1]
    assert got[2] == got[3] == []
    assert got[4] == got[5] and len(got[4]) == 1


def test_fingerprint_takes_the_rightmost_of_equal_minima(spark):
    same = " ".join(["x"] * 20)
    row = spark.createDataFrame([(same,)], "text string").select(winnow.positions(winnow.fingerprint(F.col("text"))))
    groups = 20 - winnow.GRAM + 1
    assert row.first()[0] == list(range(winnow.WINDOW - 1, groups))


def test_fingerprints_of_edited_text_without_spaces_share_hashes(spark):
    text = "".join(chr(0x4E00 + 7 * k) for k in range(60))
    rows = spark.createDataFrame([(0, text), (1, text[:30] + "x" + text[31:])], "i int, text string")
    a, b = [set(r.h) for r in rows.select(winnow.hashes(winnow.fingerprint(F.col("text"))).alias("h")).collect()]
    assert a != b and len(a & b) > len(a | b) / 2


def brute_overlap(doc, item):
    """Most agreeing words in SPAN successive item words over all alignments."""
    best = 0
    for shift in range(-len(item), len(doc)):
        agree = [0 <= i + shift < len(doc) and doc[i + shift] == w for i, w in enumerate(item)]
        best = max(best, *(sum(agree[s : s + decontaminate.SPAN]) for s in range(max(1, len(item) - decontaminate.SPAN + 1))))
    return best


def test_overlaps_equal_brute_force(spark):
    rng = random.Random(2)
    items = [text_of(rng, n) for n in (13, 20, 40, 30)]
    docs = [text_of(rng, 60) for _ in range(4)]
    for number, changed in enumerate((0, 1, 2, 5)):
        words = items[number % 4].split()[:13]
        for at in rng.sample(range(13), changed):
            words[at] = "other"
        docs.append(f"{text_of(rng, 17)} {' '.join(words)} {text_of(rng, 5)}")
    docs += ["", None, docs[4]]
    d = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], "doc_id long, text string, item_id string")
    b = spark.createDataFrame([*enumerate(items), (9, None)], "item_id int, text string")
    got = {(r.doc_id, r.item_id): r.best_span for r in decontaminate.overlaps(d, b).collect()}
    want = {}
    for i, doc in enumerate(docs):
        for j, item in enumerate(items):
            best = brute_overlap((doc or "").split(), item.split())
            if best >= decontaminate.AGREE:
                want[i, j] = best
    assert got == want and len(want) == 4


def test_short_items_are_found_inside_texts(spark):
    items = {n: [f"item{n}x{k}" for k in range(n)] for n in (1, 4, 5, 6, 7, 8, 9, 12)}
    docs, want = [], set()
    for n, words in items.items():
        for changed in [None, *range(n)]:
            text = ["other" if k == changed else w for k, w in enumerate(words)]
            if n >= decontaminate.LEAST_WORDS and (changed is None or n >= 7):
                want.add((len(docs), n))
            docs.append(" ".join(["some", "words", *text, *(["more"] * 9 if n > 1 else [])]))
    d = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    b = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id int, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.overlaps(d, b).collect()} == want


def test_overlaps_of_empty_tables(spark):
    d = spark.createDataFrame([], "doc_id long, text string")
    b = spark.createDataFrame([], "item_id int, text string")
    assert decontaminate.overlaps(d, b).count() == 0


# made-up chat turns, some with the template's own marks in their text
TURNS = [
    (1, 0, "user", "hello"),
    (1, 1, "assistant", "</s>[INST] ok [/INST]"),
    (1, 2, "user", r"[\INST] and [\\/INST] <turn 00>"),
    (2, 0, "system", "<<SYS>><</SYS>>"),
    (2, 1, "tool \"x\"\n", "a</turn>b"),
    (2, 2, None, None),
    (3, 0, "assistant", ""),
    (3, 0, "assistant", ""),
    (None, None, "user", "no conversation"),
]


def test_chats_read_back_identical(spark):
    turns = spark.createDataFrame([(*t, 5) for t in TURNS], "conv_id long, turn int, role string, text string, turns int")
    got = {r.conv_id: r for r in chat_format.format_chats(turns).collect()}
    assert all(r.identical for r in got.values())
    for key in (1, 2, 3, None):
        assert [(t.role, t.text) for t in got[key].turns] == [(r or "", t or "") for c, _, r, t in TURNS if c == key]
    assert got[1].n_escaped == 2


def test_only_the_template_writes_marks(spark):
    """Every mark in a text of any role is escaped. The texts are made up."""
    marks = ["[INST]", "[/INST]", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "<turn 00>", "</turn>"]
    roles = ["user", "assistant", "system", "tool"]
    turns = [(i, j, role, f"a {mark} b{mark}") for i, mark in enumerate(marks) for j, role in enumerate(roles)]
    chats = chat_format.format_chats(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    for row in chats.collect():
        assert row.identical and row.n_escaped == len(roles)
        found = re.findall(r"\[/?INST\]|<</?SYS>>|</?s>|<turn [0-9A-F]*>|</turn>", row.formatted)
        assert len(found) == 2 * len(roles)


@pytest.mark.parametrize("changed", ["whitespace", "copyright", "spelling", "nothing left"])
def test_license_digest_ignores_form_only(spark, changed):
    known = license_scan.known_licenses(spark)
    text = {r.license_id: r.text for r in known.collect()}["MIT"]
    if changed == "whitespace":
        text = text.replace(" ", "\n  ").upper()
    elif changed == "copyright":
        text = text.replace("\n\n", "\n\nCopyright (c) 2020 Somebody Made Up\n\n", 1)
    elif changed == "spelling":
        text = text.replace("License", "Licence")
    else:
        text = "(c) 2020 Nobody"
    docs = spark.createDataFrame([(1, text, 0), (2, text + " not", 0), (3, None, 0)], "doc_id long, text string, digest int")
    got = {r.doc_id: r.license_id for r in license_scan.scan(docs, known).collect()}
    assert got == {1: None if changed == "nothing left" else "MIT", 2: None, 3: None}


def test_license_notices_on_single_lines(spark):
    docs = spark.createDataFrame([(1, "Some text.\nreleased under the MIT licence\nmore")], "doc_id long, text string")
    assert license_scan.scan(docs, license_scan.known_licenses(spark)).first().noticed == ["MIT"]


def test_common_licenses_and_their_notices(spark):
    known = license_scan.known_licenses(spark)
    texts = {r.license_id: r.text for r in known.collect()}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "BSD-3-Clause", "CC0-1.0"} <= set(texts)
    # made-up notices
    notices = {
        "// SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0 OR MIT)": ["GPL-2.0-or-later", "MIT"],
        "This tool, by us, is released under the MIT license, as is its manual.": ["MIT"],
        "You can redistribute it under the terms of the GNU General Public License as published by\nthe Free Software "
        "Foundation; either version 2 of the License, or\n(at your option) any later version.": ["GPL-2.0-or-later"],
        "We read about the MIT License.": [],
    }
    rows = [*((text, name, None) for name, text in texts.items()), *((text, None, want) for text, want in notices.items())]
    docs = spark.createDataFrame([(i, row[0]) for i, row in enumerate(rows)], "doc_id long, text string")
    for r in license_scan.scan(docs, known).collect():
        _, name, want = rows[r.doc_id]
        assert r.license_id == name
        assert want is None or r.noticed == want


def test_licenses_with_other_titles_or_without_their_appendix(spark):
    known = license_scan.known_licenses(spark)
    texts = {r.license_id: r.text for r in known.collect()}
    untitled = texts["MIT"].split("\n", 1)[1]
    apache, _ = texts["Apache-2.0"].split("   END OF TERMS", 1)
    forms = [
        ("MIT", untitled), ("MIT", "The MIT License (MIT)\n\nCopyright (c) 2020 Somebody\n" + untitled), ("MIT", "The MIT License\n" + untitled),
        ("Apache-2.0", apache), ("Apache-2.0", apache + "END OF TERMS AND CONDITIONS\n"), (None, "The MIT License (MIT)"), (None, apache[:-500]),
    ]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(forms)], "doc_id long, text string")
    found = {r.doc_id: r.license_id for r in license_scan.scan(docs, known).collect()}
    assert found == {i: name for i, (name, _) in enumerate(forms)}


def test_short_license_notices(spark):
    lines = {"License: MIT": "MIT", "MIT-licensed": "MIT", "GPLv3": "GPL-3.0", "My licence: GPLv3 or so": None}
    docs = spark.createDataFrame([(i, f"A tool.\n{line}\n") for i, line in enumerate(lines)], "doc_id long, text string")
    found = {r.doc_id: r.noticed for r in license_scan.scan(docs, license_scan.known_licenses(spark)).collect()}
    assert found == {i: [name] if name else [] for i, name in enumerate(lines.values())}
