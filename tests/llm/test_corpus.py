"""Corpus operations against plain Python over small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from plumbline.llm import byte_bpe, chat, exact_dedup, mixing, near_dedup, personal_data, repeats, token_counts, toxicity, vector_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, score string, copies string"


def made_up_texts(n: int = 120) -> list[str | None]:
    """Random words with shared passages, exact and near copies, and degenerate texts."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "bdfgklmn" for b in ("a", "é", "io", "u")]
    passages = [[rng.choice(words) for _ in range(k)] for k in (30, 34, 35, 36, 60)]
    texts: list[str | None] = [None, "", " \n\t", "One", "one two", "x " * 35, "y " * 36, "z" * 5000, "a  b　c \x1c 😀\r\n"]
    while len(texts) < n:
        parts = [rng.choice(passages) if rng.random() < 0.4 else [rng.choice(words) for _ in range(25)] for _ in range(rng.randrange(1, 6))]
        text = sum(parts, [])
        texts.append(" ".join(text))
        if rng.random() < 0.3:  # a near copy with one word changed, and an exact one
            text[rng.randrange(len(text))] = "other"
            texts += [" ".join(text), texts[-1]]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 4}", "clash", None) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_copies(docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t].append(i)
    found = {r.doc_id: r[1:] for r in exact_dedup.mark_copies(docs).collect()}
    assert found == {i: (max(groups[t]), len(groups[t]), i == max(groups[t]), digest(t)) for i, t in texts.items()}
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {max(g) for g in groups.values()}


def test_one_row_of_every_text_stays(spark):
    # made up: rows delivered twice, texts without any id, and one id with two texts
    rows = [(1, "a"), (1, "a"), (2, "b"), (1, "b"), (None, "b"), (None, "c"), (None, "c"), (None, None), (None, ""), (3, "d"), (3, "e")]
    kept = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert Counter((r.text or "", r.doc_id) for r in kept) == Counter([("", None), ("a", 1), ("b", 2), ("c", None), ("d", 3), ("e", 3)])


def test_trie_hands_on_subtrees_and_loses_nothing():
    rng = random.Random(1)
    rows = [(bytes(rng.choices(b"ab", k=rng.randrange(9))), i) for i in range(2000)]
    trie, out = exact_dedup.Trie(True), defaultdict(list)
    for text, i in rows:
        trie.add(text, i, 1)
        if trie.size > 200:
            for t, keep, n in trie.take(trie.largest_subtree()):
                out[t].append((keep, n))
    for t, keep, n in trie.take():
        out[t].append((keep, n))
    want = Counter(t for t, _ in rows)
    assert {t: sum(n for _, n in v) for t, v in out.items()} == want
    assert {t: max(k for k, _ in v) for t, v in out.items()} == dict(rows)


def test_repeated_passages(docs, texts):
    words = {i: WORD.findall(t) for i, t in texts.items()}
    seen = Counter(tuple(w[j : j + 35]) for w in words.values() for j in range(len(w) - 34))
    want = {}
    for i, w in words.items():
        gone = {k for j in range(len(w) - 34) if seen[tuple(w[j : j + 35])] > 1 for k in range(j, j + 35)}
        want[i] = (" ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone))
    assert {r.doc_id: r[1:] for r in repeats.without_repeats(docs).collect()} == want


def test_near_copies(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets[i] = {tuple(w[j : j + 3]) for j in range(max(1, len(w) - 2))} if w else set()
    component = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    found = {r.doc_id: r[1:] for r in near_dedup.mark_near_copies(docs).collect()}
    assert found == {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}


def test_near_copies_within_a_template_family(spark):
    # made up: all texts share most of their words; only the two of a pair are similar enough
    common = " ".join(f"form{i}" for i in range(92))
    rows = []
    for i in range(400):
        pair = " ".join(f"pair{i // 2}x{j}" for j in range(4))
        rows.append((i, f"{common} {pair} " + " ".join(f"own{i}x{j}" for j in range(6 + i // 2 % 2))))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    sets = [{tuple(w[j : j + 3]) for j in range(len(w) - 2)} for w in (t.split() for _, t in rows)]
    alike = {(i, j) for i in range(400) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])}
    assert alike == {(i + 1, i) for i in range(0, 400, 2)}
    assert {r.doc_id: r.component_id for r in near_dedup.mark_near_copies(table).collect()} == {i: i - i % 2 for i in range(400)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (99, 100)], "u long, v long")
    found = {r.doc_id: r.component_id for r in near_dedup.components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {100: 99}


def test_mix_reaches_targets(docs, texts):
    rows = mixing.with_copies(docs).collect()
    again = {r.doc_id: r.copies for r in mixing.with_copies(docs.repartition(3)).collect()}
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        assert r["size"] == len(WORD.findall(texts[r.doc_id])) and 0 <= r.copies <= 2 and again[r.doc_id] == r.copies
        taken[r.source] += r["size"] * r.copies
        size[r.source] += r["size"]
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for s in size:
        assert target[s] <= 2 * size[s] and abs(taken[s] - target[s]) <= 0.05 * target[s]
    mix = mixing.mixed(docs)
    assert mix.columns == docs.columns and mix.count() == sum(again.values())


def test_toxic_pairs_of_words_are_learned(spark):
    # made up: "snark" and "blorp" are harmless alone and toxic together
    rng = random.Random(2)
    rows = []
    for i in range(1600):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        words = [rng.choice(["sun", "rain", "tree", "road", "lamp"]) for _ in range(12)] + ["snark"] * a + ["blorp"] * b
        rows.append((i, " ".join(rng.sample(words, len(words))), int(a and b)))
    table = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, toxic int")
    machine = toxicity.train(table, table.filter("doc_id < 1200").select("doc_id", "toxic"))
    scored = toxicity.score(table, machine, 0.5).filter("doc_id >= 1200 OR doc_id IS NULL").collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert sum(r.predicted == r.toxic for r in scored if r.doc_id is not None) >= 0.97 * 400


def test_nearest_vectors(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.5, 0.25, 0.5]) for _ in range(4)]) for i in range(150)]
    odd = [(1000, None), (1010, [1.0, None, 1.0, 1.0]), (1020, [float("nan")] * 4), (1030, [float("inf")] * 4)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in vector_search.nearest(vector_search.whole_vectors(vectors), F.col("vec_id") % 10 == 0).orderBy("rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    for i, x in rows[::10]:
        scores = [(j, round(sum(1024 * a * 1024 * b for a, b in zip(x, y)))) for j, y in rows if j != i]
        assert found[i] == sorted(scores, key=lambda s: (-s[1], s[0]))[:10]
    assert len(found) == 15


def test_token_counts_and_encoding_match_the_libraries(docs, texts):
    import sentencepiece
    import tiktoken

    folder = os.environ["TOKENIZER_DIR"]
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_counts.MODEL))
    counted = token_counts.count_tokens(docs, os.path.join(folder, token_counts.MODEL)).collect()
    assert {r.doc_id: r[1:] for r in counted} == {i: (len(t.encode()), len(model.encode(t))) for i, t in texts.items()}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    path = byte_bpe.ranks_path(folder)
    reference = tiktoken.Encoding("reference", pat_str=pattern, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    encoded = byte_bpe.encode_texts(docs, path)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: reference.encode_ordinary(t) for i, t in texts.items()}
    assert {r.doc_id: bytes(r.decoded).decode() for r in byte_bpe.decode_ids(encoded, path).collect()} == texts


def test_long_texts_are_encoded_in_pieces(monkeypatch):
    import tiktoken

    path = byte_bpe.ranks_path()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    reference = tiktoken.Encoding("reference", pat_str=pattern, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rng = random.Random(7)
    texts = ["".join(rng.choices(["ab", "né", " ", "  ", "\n", "12", "'s", "!"], k=k)) for k in (0, 3, 3000, 0, 900, 1)] + ["x" * 700]
    codec = byte_bpe.Codec(path)
    monkeypatch.setattr(byte_bpe, "SLICE_BYTES", 100)
    monkeypatch.setattr(byte_bpe, "WORD_BYTES", 50)
    monkeypatch.setattr(byte_bpe, "TOKENS_AT_ONCE", 64)
    monkeypatch.setattr(byte_bpe, "KNOWN_BYTES", 5000)
    ids = codec.encode(texts)
    assert [list(memoryview(i).cast("i")) for i in ids] == [reference.encode_ordinary(t) for t in texts]
    assert codec.decode(byte_bpe._packed(ids)) == [t.encode() for t in texts]


def test_encoding_a_long_text_takes_little_memory():
    codec = byte_bpe.Codec(byte_bpe.ranks_path())
    tracemalloc.start()
    try:
        codec.encode(["one of many words " * 150_000])
        assert tracemalloc.get_traced_memory()[1] < 40_000_000
    finally:
        tracemalloc.stop()


def test_personal_data(spark):
    # all addresses and numbers are made up
    texts = ["😀 a@b.com_x@y.zz 1.2.3.4.5.6.7.8", "4111 1111 1111 1111, +1 (988) 555-2485", "1.1.1.256 +12345678", None, "", "1" * 3000]
    texts += [f"my account number +1 {5551230000 + i} ok" for i in range(20)] + ["my account number 77-ab-123 ok"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = {r.doc_id: {k: [tuple(s) for s in r[k]] for k in (*personal_data.KINDS, "id") if r[k]} for r in found.collect()}
    assert rows[0] == {"email": [(2, 9), (9, 16)], "ip": [(17, 24), (25, 32)]}
    assert rows[1] == {"card": [(0, 19)], "phone": [(21, 38)]}
    assert rows[2] == rows[3] == rows[4] == rows[5] == {}
    assert rows[26] == {"id": [(18, 27)]}  # found by the words before it alone


def test_chat_round_trip_and_rewritten_history(spark):
    # made-up turns, some of which hold markers
    rows = [(1, 1, "assistant", r"\### </turn> ok"), (1, 0, "user", "<turn user>"), (2, 0, None, None), (None, 3, "user", "a")]
    rows += [(3, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(80)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_conversations(table)).collect()}
    for conv in (1, 2, 3, None):
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=lambda r: r[1])]
        loss = "".join(t for role, t in turns if role == "assistant")
        assert found[conv][1:5] == (len(turns), digest("".join(f"{a}\n{b}\n" for a, b in turns)), len(loss), digest(loss))
    forgetful = lambda turns: "".join(f"[{r}]" for r, _ in turns[:-1]) + "".join(f"[{r}:{t}]" for r, t in turns[-1:])
    assert chat.locate([("a", "x"), ("b", "y")], forgetful)[2] and not chat.locate([("a", "x"), ("b", "y")], chat.marked_turns)[2]


def test_templates_see_whole_conversations(spark):
    # made-up turns
    turns = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(70)]
    table = spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)], "conv_id long, turn long, role string, text string")

    def closed(turns):  # only takes turns that alternate from a user's on, and ends with a marker
        assert all(role == ("user", "assistant")[i % 2] for i, (role, _) in enumerate(turns))
        return "".join(f"[{role}:{text}]" for role, text in turns) + "[end]"

    row = chat.format_conversations(table, closed).first()
    assert row.formatted == closed(turns)
    assert [row.formatted[t.text_start : t.text_end] for t in row.turns] == [text for _, text in turns]

    forgets_late = lambda turns: "".join(f"[{text if len(turns) - i < 50 else ''}]" for i, (_, text) in enumerate(turns))
    assert chat.format_conversations(table, forgets_late).first().history_rewritten
    assert chat.locate(turns, chat.marked_turns) == chat.locate(turns, chat.marked_turns, independent=True)


def base_matches(text: str) -> dict[str, list[tuple[int, int]]]:
    """The four kinds by Python's own patterns, in plain form."""

    def luhn(d):
        return sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(reversed(d))) % 10 == 0

    def card(m):
        d = re.sub("[^0-9]", "", m)
        return 13 <= len(d) <= 19 and luhn(d)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", card),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    return {k: [m.span() for m in re.finditer(p, text) if fits(m[0])] for k, (p, fits) in kinds.items()}


def test_base_personal_data_equals_plain_patterns(spark):
    # made-up strings of the signs that the patterns react to, and one text with very many matches
    rng = random.Random(11)
    texts = ["".join(rng.choices(["1", "25", "4111 1111 1111 1111", ".", "@", "a", "b.c", " ", "-", "+", "(", "é", "😀", "1.2.3.4"], k=rng.randrange(60))) for _ in range(400)]
    texts.append("from 10.0.0.1 é " * 30_000)
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8))
    for r in found.collect():
        assert {k: [tuple(s) for s in r[k]] for k in personal_data.KINDS} == base_matches(texts[r.doc_id]), texts[r.doc_id][:80]


def test_discovered_identifiers_make_new_contexts_credible(spark):
    # made up: "badge code" never stands before a seed, only before values that "reach me" discovers
    texts = [f"please reach me user{i}@example.com today" for i in range(30)]
    texts += [f"please reach me zx-{i}-77 today" for i in range(6)] + [f"the badge code zx-{i}-77 works" for i in range(6)]
    texts += ["the badge code qq-900-1 works", "the year was 20245 then"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r["id"]] for r in found.collect()}
    assert rows[42] == ["qq-900-1"] and rows[43] == [] and rows[30] == ["zx-0-77"]


def test_wide_toxic_vocabulary_is_learned(spark):
    # made up: 2,000 toxic words, each in few documents, among harmless ones
    rng = random.Random(4)
    rows = []
    for i in range(4000):
        words = [f"plain{rng.randrange(3000)}" for _ in range(30)]
        if i % 2:
            words[::2] = [f"{rng.randrange(2000):04d}grr" for _ in range(15)]
        rows.append((i, " ".join(words), i % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.train(table, table.filter("doc_id < 3600").select("doc_id", "toxic"))
    wrong = toxicity.score(table, machine).filter("doc_id >= 3600 AND predicted <> toxic").count()
    assert wrong <= 0.03 * 400
    kept = toxicity.drop_toxic(table.withColumn("_toxicity", F.lit("user's own")), table.select("doc_id", "toxic"))
    assert kept.columns == [*table.columns, "_toxicity"] and kept.filter("toxic = 1").count() <= 40 and kept.filter("toxic = 0").count() >= 1960


def test_held_out_labels_have_no_part_in_scores(spark, tmp_path):
    # made up; the second folder has the held-out labels turned around
    rows = [(i, f"tree road {'snark' if i % 3 == 0 else 'lamp'} sun", int(i % 3 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    turned = F.when(toxicity.held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")).alias("toxic")
    results = []
    for name, toxic in (("a", F.col("toxic")), ("b", turned)):
        table.select("doc_id", "text").write.parquet(str(tmp_path / name / "documents.parquet"))
        table.select("doc_id", toxic).write.parquet(str(tmp_path / name / "labels.parquet"))
        results.append(sorted(map(tuple, toxicity.toxicity_scores(spark, str(tmp_path / name)).collect())))
    assert results[0] == results[1] and 100 < sum(r[1] for r in results[0]) < 200


def test_near_copies_with_repeated_ids(spark):
    # made up: id 1 stands for two texts, of which one has a near copy
    long = " ".join(f"w{i}" for i in range(200))
    rows = [(0, long), (1, long + " end"), (1, "quite another text that nobody else has"), (None, long + " fin"), (2, None)]
    kept = near_dedup.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 3 and sum((r.text or "").startswith("w0") for r in kept) == 1


def test_copies_keep_a_users_columns(spark):
    table = spark.createDataFrame([(i, "a b c", "s", i * 10, "p") for i in range(5)], "doc_id long, text string, source string, rank long, part string")
    marked = mixing.with_copies(table)
    assert marked.columns == [*table.columns, *mixing.ADDED]
    assert {(r.doc_id, r["rank"], r.part) for r in marked.collect()} == {(i, i * 10, "p") for i in range(5)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    for result in (exact_dedup.mark_copies(empty), repeats.without_repeats(empty), near_dedup.mark_near_copies(empty), mixing.with_copies(empty), personal_data.find_personal_data(empty)):
        assert result.count() == 0
