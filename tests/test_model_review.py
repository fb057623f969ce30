"""Calibrated scores, explained predictions and doubtful labels against brute-force versions."""

from __future__ import annotations

import math
import random

import numpy as np

from plumbline.operators import calibration

SCORED = "g string, record_id long, label string, score double"


def _rising_fit(points: dict[float, list[int]]) -> dict[float, float]:
    """The best rising fit by its definition: the largest over starts of the smallest mean over ends."""
    scores = sorted(points)
    mean = lambda a, b: sum(sum(points[s]) for s in scores[a : b + 1]) / sum(len(points[s]) for s in scores[a : b + 1])
    return {s: max(min(mean(a, b) for b in range(i, len(scores))) for a in range(i + 1)) for i, s in enumerate(scores)}


def test_calibration_is_the_best_rising_fit(spark):
    draw = random.Random(5)
    rows = [("few", i, (">50K" if i % 2 else "<=50K"), (i + 1) / 10) for i in range(4)]
    rows += [("many", i, ">50K" if draw.random() < 1 / (1 + math.exp(-s)) else "<=50K", s) for i in range(400) for s in [draw.randint(-30, 30) / 10]]
    rows += [("odd", 1, ">50K", math.nan), ("odd", 2, "<=50K", None), ("odd", 3, ">50K", math.inf)]
    blocks = calibration.fit_calibration(spark.createDataFrame(rows, SCORED).repartition(7), ["g"], ">50K").cache()
    asked = rows + [("few", 90, None, 0.05), ("few", 91, None, 0.35), ("few", 92, None, 9.0), ("none", 1, None, 0.5)]
    found = {(r.g, r.record_id): r.probability for r in calibration.calibrated(spark.createDataFrame(asked, SCORED), blocks, ["g"]).collect()}
    assert len(found) == len(asked)
    assert [found["few", i] for i in (0, 1, 2, 3, 90, 91, 92)] == [0, 0.5, 0.5, 1, 0, 0.5, 1]
    assert all(found[k] is None for k in found if k[0] in ("odd", "none"))
    points: dict[float, list[int]] = {}
    for g, _, label, score in rows:
        if g == "many":
            points.setdefault(score, []).append(label == ">50K")
    fit = _rising_fit(points)
    assert all(abs(found[g, i] - fit[s]) < 1e-12 for g, i, _, s in rows if g == "many")
