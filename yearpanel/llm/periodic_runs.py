"""Periodic runs: stretches of words that repeat with a fixed period.

Menus, boilerplate and stuck generators write the same words over and over. A run is a
longest possible stretch of a text in which every word equals the one a period earlier,
the period being the smallest such distance.

Method: every run holds a Lyndon root, that is a period that is smaller than its own
other rotations, either by the order of words or by its inverse, and at that place the
root is the longest Lyndon word. So the longest Lyndon words at all places, by both
orders, hold the roots of all runs. They come from the first phase of Baier's suffix
sorter, which groups the suffixes by that word, from the greatest group down. A root
grows into its run by comparing words on both sides, once per run.

Time and memory grow with the text's length. Each text is worked out alone, in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

#: A run has at least this many words, and at least this many periods.
MIN_LENGTH, MIN_PERIODS = 24, 3
PARTS = ("start", "length", "period")
FOUND = StructType([*[StructField(p, ArrayType(LongType())) for p in PARTS], StructField("collapsed", StringType())])


def lyndon_lengths(codes: list[int], size: int) -> list[int]:
    """Length of the longest Lyndon word at each place of ``codes``, whose values lie
    below ``size``.

    Groups of suffixes are taken from the greatest down. A suffix of the present group
    ends the Lyndon word of the nearest suffix to its left that is still to come, or
    continues it: that one's word grows by the group's word, and it moves to a group just
    above its own. Its suffixes stay in the order of the text throughout.
    """
    n = len(codes)
    members: list[list[int]] = [[] for _ in range(size)]
    for i, code in enumerate(codes):
        members[code].append(i)
    group, alive, length = codes[:], [len(m) for m in members], [1] * size
    above, below = [*range(1, size), -1], [*range(-1, size - 1)]
    left, right = [*range(-1, n)], [*range(1, n + 2)]  # suffixes still to come
    found = [0] * n
    g = size - 1
    while g >= 0:
        word = length[g]
        targets: list[int] = []
        times: list[int] = []
        before = -1
        for i in members[g]:
            if group[i] != g:
                continue
            found[i] = word
            target, after = left[i], right[i]
            left[after] = target
            if target < 0:
                continue
            right[target] = after
            if target == before:
                times[-1] += 1
            else:
                targets.append(target)
                times.append(1)
                before = target
        if len(targets) == 1:
            moves = {(times[0], group[before]): targets}
            order = list(moves)
        else:
            moves = {}
            for target, count in zip(targets, times):
                moves.setdefault((count, group[target]), []).append(target)
            order = sorted(moves, reverse=True)
        for count, old in order:
            moved = moves[count, old]
            if len(moved) == alive[old]:  # the whole group grows alike and keeps its place
                length[old] += count * word
                continue
            new, up = len(members), above[old]
            members.append(moved)
            alive.append(len(moved))
            alive[old] -= len(moved)
            length.append(length[old] + count * word)
            above.append(up)
            below.append(old)
            above[old] = new
            below[up] = new
            for i in moved:
                group[i] = new
        g = below[g]
    return found


def _alike(codes: np.ndarray, a: int, b: int, way: int) -> int:
    """How many words are equal from places a < b on, going right (1) or left (-1)."""
    same, step = 0, 32
    while True:
        if way > 0:
            x, y = codes[a + same : a + same + step], codes[b + same : b + same + step]
            x = x[: len(y)]
        else:
            end = a + 1 - same
            x = codes[max(0, end - step) : max(0, end)][::-1]
            y = codes[b + 1 - same - len(x) : b + 1 - same][::-1]
        differ = np.flatnonzero(x != y)
        if len(differ):
            return same + int(differ[0])
        same += len(x)
        if len(x) < step:
            return same
        step *= 2


def runs_of(words: list, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of the words, by start, then period. Runs
    have ``min_periods`` periods or more, two at least.

    A run holds each of its words once per period, so rarer words part the text into
    stretches that are searched alone.
    """
    shortest = max(min_length, min_periods)
    if len(words) < shortest:
        return []
    ids: dict = {}
    codes = np.array([ids.setdefault(word, len(ids)) for word in words])
    rare = np.flatnonzero(np.bincount(codes)[codes] < min_periods)
    bounds = np.concatenate(([-1], rare, [len(words)]))
    found = []
    for at in np.flatnonzero(np.diff(bounds) > shortest):
        first = int(bounds[at]) + 1
        runs = _runs_within(codes[first : bounds[at + 1]], min_length, min_periods)
        found += [(first + start, length, period) for start, length, period in runs]
    return found


def _runs_within(words: np.ndarray, min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    known, codes = np.unique(words, return_inverse=True)
    n, top = len(codes), len(known) - 1
    # a root in the first period of its run is followed by at least so many equal words
    sure = max(1, min_length - 2 * min_length // min_periods)
    found: set[tuple[int, int, int]] = set()
    for order in (codes, top - codes):
        periods = np.array(lyndon_lengths(order.tolist(), top + 1))
        roots = np.flatnonzero(np.arange(n) + periods + sure <= n)
        for ahead in range(sure):
            roots = roots[codes[roots + ahead] == codes[roots + periods[roots] + ahead]]
        ends: dict[int, int] = {}
        for i, period in zip(roots.tolist(), periods[roots].tolist()):
            if i + period <= ends.get(period, 0):
                continue  # lies in a run that is known
            start = i + 1 - _alike(codes, i, i + period, -1)
            end = i + period + _alike(codes, i, i + period, 1)
            ends[period] = end
            if end - start >= max(min_length, min_periods * period):
                found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words but for those that some run holds after its first period."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at : max(at, start)]
        at = max(at, end)
    return kept + words[at:]


@F.pandas_udf(FOUND)
def _worked_out(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = []
        for text in texts:
            words = (text or "").encode().split()  # bytes split at 0x20 and 0x09 to 0x0D alone
            runs = runs_of(words)
            columns = zip(*runs) if runs else ((), (), ())
            rows.append((*map(list, columns), b" ".join(without_repeats(words, runs)).decode()))
        yield pd.DataFrame(rows, columns=FOUND.names)


def periodic_runs(text: Column) -> Column:
    """Struct of a text's ``runs`` (structs of ``start``, counted in words from 0,
    ``length`` and ``period``, by start, then period) and its ``collapsed`` text: the
    words that repeat nothing of a run, joined by single spaces. Words are what white
    space of ASCII parts. Null and empty texts have no runs and collapse to an empty text."""
    found = _worked_out(text)
    return F.struct(
        F.arrays_zip(*[found[p].alias(p) for p in PARTS]).alias("runs"),
        found["collapsed"].alias("collapsed"),
    )


def digests(found: Column) -> list[Column]:
    """Columns that sum up a result of :func:`periodic_runs`: how many runs there are, the
    run with most periods (by exact comparison; the first of equal ones), and digests of
    the list of runs and of the collapsed text."""
    runs = found["runs"]
    most = F.aggregate(
        F.slice(runs, 2, F.greatest(F.size(runs), F.lit(1))),
        F.get(runs, F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.transform(runs, lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return [
        F.size(runs).cast("long").alias("n_runs"),
        most["start"].alias("start"),
        most["length"].alias("length"),
        most["period"].alias("period"),
        F.floor(1000 * most["length"] / most["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.encode(found["collapsed"], "UTF-8"), 256).alias("collapsed_sha256"),
    ]
