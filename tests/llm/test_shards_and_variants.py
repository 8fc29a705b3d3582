"""Byte shards and spelling variants on small rows built here, each against a plain reference. All texts are made up for the tests."""

import random
from collections import Counter

import pytest

from nomina.llm.byte_shards import HEAD_BYTES, shard_by_bytes
from nomina.llm.variants import group_variants, long_words, near_words

DOCS = "doc_id long, text string, shard string, range int, size string"


def documents(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "old", 1, "z") for i, t in enumerate(texts)], DOCS)


def random_texts(n, seed=1):
    rng = random.Random(seed)
    return ["é" * rng.randrange(1, 400) + str(rng.random()) for _ in range(n)]


@pytest.mark.parametrize("texts, piece_bytes", [
    (random_texts(900), 1 << 30),
    (random_texts(900), 3000),  # several pieces for each shard
    (["the same text"] * 500 + random_texts(100), 1 << 30),
    (["the same text"] * 700 + ["another one"] * 300, 2000),
])
def test_shards_have_equal_bytes_and_gapless_slots(spark, texts, piece_bytes):
    rows = shard_by_bytes(documents(spark, texts), 7, piece_bytes).collect()
    assert sorted((r["doc_id"], r["text"]) for r in rows) == list(enumerate(texts))
    size = [len(t.encode()) + HEAD_BYTES for t in texts]
    for shard in range(7):
        own = [r for r in rows if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(size[r["doc_id"]] for r in own) - sum(size) / 7) <= max(size) + 0.02 * sum(size) / 7


def test_copies_share_a_shard_where_bytes_allow(spark):
    texts = random_texts(400) * 3
    rows = shard_by_bytes(documents(spark, texts), 5).collect()
    assert len({(r["text"], r["shard"]) for r in rows}) == 400


def test_odd_documents_are_dealt(spark):
    texts = [None, "", None, " ", "word " * 40_000, "a"]
    rows = shard_by_bytes(documents(spark, texts), 3).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(6)) and {r["size"] for r in rows} == {"z"}
    repeated = spark.createDataFrame([(1, "a")] * 5 + [(None, "b")] * 2, "doc_id long, text string")
    assert sorted((r["shard"], r["slot"]) for r in shard_by_bytes(repeated, 1).collect()) == [(0, k) for k in range(7)]
    assert shard_by_bytes(documents(spark, []), 3).count() == 0


def is_near(a, b):
    """Whether one inserted, deleted or replaced character makes a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants(words):
    """The expected rows, by comparing all pairs."""
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= 6).items() if c >= 5}
    near = {w: [v for v in n if is_near(w, v)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if n[v] >= 5 * n[w]}
    rows = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return rows


def test_variants_equal_all_pairs(spark):
    rng = random.Random(3)
    words = [None, "", "short", "aaaaaa", "aaaaaaa", "aaaaaaaa"] * 6 + ["aaaaaab"] * 40
    for _ in range(60):
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(6, 9)))
        words += [word] * rng.choice([3, 5, 6, 30, 160, 900])
    for first, count in (("chain", 800), ("chaim", 160), ("xhaim", 30), ("xhain", 5)):
        words += [first + "link"] * count
    got = {tuple(r) for r in group_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == variants(words)
    assert any(form and form != root for _, form, root, *_ in got)


def test_no_words_have_no_variants(spark):
    nothing = spark.createDataFrame([], "word string")
    assert group_variants(nothing).count() == 0
    assert near_words(spark.createDataFrame([("lonely", 7)], "word string, n long")).count() == 0


def test_runs_of_letters_are_whole_words(spark):
    texts = ["Straße-Garden GARDENS,short ÉCOLES x1234567", None, "", "garden" * 3000]
    docs = documents(spark, texts)
    assert sorted((r["doc_id"], r["word"]) for r in long_words(docs).collect()) == [(0, "garden"), (0, "gardens"), (0, "straße"), (0, "École" + "s"), (3, "garden" * 3000)]
