"""Quality verdicts: counts against plain Python, and outliers of made-up groups."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from plumbline.llm import outliers

DOCS = "doc_id long, lang string, source string, text string, distance string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text: str) -> tuple:
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in (i, i + 1, i + 2)}
    seen, copies = set(), 0
    for line in filter(WORD.search, text.split("\n")):
        copies += line in seen
        seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated)


def prose(rng: random.Random, words: int, letters: str = "aeionrst") -> str:
    made = ["".join(rng.choices(letters, k=rng.randrange(2, 9))) for _ in range(words)]
    return " ".join(made[:-1]) + "\n" + made[-1]


def test_outliers_of_each_group(spark):
    rng = random.Random(8)
    rows = []
    for i in range(900):  # made up: every sixth text of one source is made of symbols, a usual thing in another
        source = ("web", "code", None)[i % 3]
        junk = source == "web" and i % 18 == 0
        text = prose(rng, rng.randrange(60, 200), "ab#*|" if junk or source == "code" else "aeionrst")
        rows.append((i, "en", source, text, "clash"))
    odd = [None, "", " \n\t\n", "x", "a b c a b c\n\nline\nline\n line\nline", "é ü\x1c 😀\r\n", "word " * 200, "#" * 70_000, prose(rng, 20_000)]
    rows += [(1000 + i, None, "web", t, None) for i, t in enumerate(odd)] + [(None, "en", "web", rows[3][3], None)]
    found = outliers.judge(spark.createDataFrame(rows, DOCS).repartition(5)).collect()
    texts = {r[0]: r[3] or "" for r in rows}
    assert len(found) == len(rows)
    for r in found:
        counts = counted(texts[r.doc_id])
        assert tuple(r)[1:6] == counts
        assert r.base_failed == (counts[0] < 50 or counts[4] > 0.5 * counts[0])
        junk = r.doc_id is not None and r.doc_id < 900 and r.doc_id % 18 == 0
        assert r.kept == (not r.base_failed and not junk), r


def test_small_and_empty_tables_keep_what_passes_the_limits(spark):
    rng = random.Random(9)
    rows = [(i, "en", "web", prose(rng, 80), None) for i in range(5)] + [(9, "en", "web", "###### " * 30 + prose(rng, 60), None)]
    assert [r.kept for r in outliers.judge(spark.createDataFrame(rows, DOCS)).collect()] == [True] * 6
    assert outliers.judge(spark.createDataFrame([], DOCS)).count() == 0


def test_settled_groups_take_no_part_in_further_steps(spark, monkeypatch):
    rng, taken, estimates = random.Random(10), [], outliers._estimates

    def watched(sums):
        taken.append({r.group for r in sums.select("group").collect()})
        return estimates(sums)

    monkeypatch.setattr(outliers, "_estimates", watched)
    # one group is even; in the other, two clouds overlap, so its core moves for several steps
    rows = [("even", *[rng.gauss(0, 1) for _ in outliers.NAMES]) for _ in range(400)]
    rows += [("two clouds", *[rng.gauss(3 * (i % 5 < 2), 1 + i % 3) for _ in outliers.NAMES]) for i in range(400)]
    found = outliers.minimum_covariance(spark.createDataFrame(rows, ["group", *outliers.NAMES])).collect()
    assert sorted(r.group for r in found) == ["even", "two clouds"]
    assert all(after <= before for before, after in zip(taken, taken[1:])) and len(taken[-1]) == 1


def test_chi_square_quantiles():
    assert outliers._chi_square(0.95, 7) == pytest.approx(14.07, rel=0.01) and outliers._share_below(14.07, 7) == pytest.approx(0.95, abs=0.002)
