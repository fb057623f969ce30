"""The corpus pipeline, stage by stage, over documents that the test makes up."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The documents and what each stage left, by stage."""
    rng = random.Random(7)
    clean = [" ".join(f"word{rng.randrange(4000)}" for _ in range(rng.randint(20, 60))) for _ in range(600)]
    toxic = [" ".join(rng.sample(f"snark blorp {t}".split(), 22)) for t in clean[:200]]  # made up: these two words mark toxic texts
    toxic = [t if "snark" in t else f"snark blorp {t}" for t in toxic]
    long = " ".join(f"long{i}" for i in range(200))
    rows = [(i, t, "web" if i % 3 else "books") for i, t in enumerate(clean)]
    rows += [(1000 + i, t, "web") for i, t in enumerate(toxic)]
    rows += [(2000 + i, clean[1], "web") for i in range(40)]  # exact copies
    rows += [(3000 + i, f"{long} end{i}", None) for i in range(30)]  # near copies
    rows += [(4000, None, "web"), (4001, "", "books"), (4001, "another text under the same id", "books")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(*r, "user's own") for r in rows], "doc_id long, text string, source string, copies string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(r[0], int(1000 <= r[0] < 2000)) for r in rows if r[0] < 2000], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    found = {"": spark.read.parquet(f"{folder}/documents.parquet")}
    last = found[""]
    for name, stage in corpus_pipeline.STAGES:
        last = found[name] = corpus_pipeline.tables.written(stage(spark, last, folder), name.replace(" ", "-"))
    return found


def _texts(df) -> list:
    return [r.text for r in df.collect()]


def test_filters_drop_what_they_are_for_and_nothing_else(stages):
    given, decent, single, apart = (stages[k] for k in ("", "toxicity", "exact dedup", "near dedup"))
    assert given.columns == decent.columns == single.columns == apart.columns == stages["source mix"].columns
    ids = {r.doc_id for r in decent.collect()}
    assert len([i for i in ids if 1000 <= i < 2000]) <= 10 and len(ids - set(range(1000, 2000))) >= 660
    assert Counter(t or "" for t in _texts(single)) == Counter({t or "" for t in _texts(decent)})
    left = _texts(apart)
    near = [t for t in left if t and t.startswith("long0 ")]
    assert len(near) == 1 and "another text under the same id" in left
    assert set(left) - set(near) == {t for t in _texts(single) if not (t and t.startswith("long0 "))}


def test_mix_repeats_documents_and_encoding_loses_nothing(stages):
    words = lambda texts: sum(len((t or "").split()) for t in texts)
    before, mixed = _texts(stages["near dedup"]), _texts(stages["source mix"])
    assert max(Counter(t for t in mixed if t).values()) <= 2 and set(mixed) <= set(before)
    assert abs(words(mixed) - 1.5 * words(before)) <= 0.03 * words(before)
    encoded = stages["byte-level BPE"].collect()
    assert Counter(bytes(r.decoded).decode() for r in encoded) == Counter(t or "" for t in mixed)
