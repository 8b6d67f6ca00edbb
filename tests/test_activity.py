"""Keyword bursts and askers' sessions against plain recomputation."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tagscope.operators import bursts, sessions
from tagscope.plans import jobs
from tagscope.plans.archive import Archive


def test_bursts_are_the_best_of_all_choices():
    rng = np.random.default_rng(2)
    gains = np.concatenate((rng.normal(size=(150, 9)), rng.integers(-2, 3, (150, 9)).astype(float)))
    found = bursts.burst_months(gains, 1.0)

    def value(row, chosen):
        begun = sum(c and not before for before, c in zip((0, *chosen), chosen))
        return round(sum(g for g, c in zip(row, chosen) if c) - begun, 9), -sum(chosen)

    for row, own in zip(gains, found):
        assert value(row, tuple(own.astype(int))) == max(value(row, c) for c in itertools.product((0, 1), repeat=9))


def test_planted_burst_is_found(spark):
    """A word with a steady use and one month with far more, in an archive with a gap."""
    rng = random.Random(1)
    rows = [("steady", 2010 + m // 12, m % 12 + 1) for m in range(36) if m != 20 for _ in range(40)]
    rows += [("other", 2010 + m // 12, m % 12 + 1) for m in range(36) if m != 20 for _ in range(rng.randrange(900, 1000))]
    rows += [("release", 2011, 3)] * 200 + [("release", 2010 + m // 12, m % 12 + 1) for m in range(36) if m != 20 for _ in range(3)] + [("", 2012, 1), ("late", None, None), ("late", 2012, None)]
    got = [tuple(r) for r in bursts.keyword_bursts(spark.createDataFrame(rows, "word string, year int, month int")).collect()]
    (word, first, last, uses, weight), = got
    totals = Counter((y, m) for w, y, m in rows if w and y and m)
    p = 305 / sum(totals.values())
    assert (word, first, last, uses) == ("release", date(2011, 3, 1), date(2011, 3, 1), 203)
    assert abs(weight - (203 * math.log(2) - totals[2011, 3] * math.log1p(p) - math.log(36))) < 1e-9
    assert bursts.keyword_bursts(spark.createDataFrame([], "word string, year int, month int")).count() == 0


def test_bursts_of_an_archive_never_touch(spark, mid_dir):
    by_word = defaultdict(list)
    for r in jobs.keyword_bursts(spark, mid_dir).collect():
        assert r.weight > 0 and r.occurrences > 0
        by_word[r.word].append((r.first_month, r.last_month))
    assert by_word
    for runs in by_word.values():
        runs.sort()
        assert all((b[0] - a[1]).days > 31 for a, b in itertools.pairwise(runs))


def _sessions(times):
    owners = defaultdict(list)
    for owner, asked in times:
        if owner is not None and asked is not None:
            owners[owner].append(asked)
    out = []
    for owner, asked in owners.items():
        asked.sort()
        starts = [0] + [i for i in range(1, len(asked)) if asked[i] - asked[i - 1] > timedelta(hours=24)]
        out += [(owner, asked[a], asked[b - 1], b - a) for a, b in zip(starts, [*starts[1:], len(asked)])]
    return sorted(out)


def test_sessions_with_gaps_on_the_limit(spark):
    start = datetime(2015, 12, 31, 10)
    hours = [0, 0, 24, 48, 72.001, 96, 200]
    rows = [(1, start + timedelta(hours=h)) for h in hours] + [(2, start), (None, start), (3, None)]
    got = sessions.owner_sessions(spark.createDataFrame(rows, "owner_user_id long, asked timestamp_ntz")).collect()
    assert sorted(tuple(r) for r in got) == _sessions(rows) and len(got) == 4


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_sessions_of_an_archive(spark, request, folder):
    folder = request.getfixturevalue(folder)
    known = {r.id for r in Archive(spark, folder).questions.where("year is not null").collect()}
    raw = {r.id: (r.owner_user_id, r.creation_date) for r in Archive(spark, folder).raw_questions.collect() if r.id in known}
    times = [(owner, datetime.fromisoformat(text.strip()[:19])) for owner, text in raw.values()]
    got = sorted(tuple(r) for r in jobs.owner_sessions(spark, folder).collect())
    assert got == _sessions(times) and sum(r[3] for r in got) == sum(owner is not None for owner, _ in times)
