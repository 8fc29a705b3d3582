"""The whole way from documents to token files. All texts are made up for the test."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=90):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


def folder(spark, path, texts, items):
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(not (t or "").startswith("#")), 0) for i, t in enumerate(texts[:150])], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_stages_drop_what_they_should_and_little_else(spark, tmp_path):
    texts = [prose(k) if k % 5 else "### " + " $$$ ".join(prose(k, 40).split()) for k in range(250)]
    item = prose(900, 30) + ". The answer is " + prose(901, 4) + "."
    copied, leaked = len(texts), len(texts) + 1
    texts += [texts[1] + " more", prose(902) + " " + item + " " + prose(903), None, ""]
    rows = corpus_pipeline.run(spark, folder(spark, tmp_path / "in", texts, [item])).collect()
    kept = [r["doc_id"] for r in rows]
    sound = {k for k in range(250) if k % 5}
    assert len(set(kept)) == len(kept) and not {copied, leaked, *range(0, 250, 5)} & set(kept)
    assert len(sound & set(kept)) >= 0.85 * len(sound)  # the mix takes nine tenths of the words
    assert sum(r["n_tokens"] for r in rows) == max(r["start"] + r["n_tokens"] for r in rows)


def test_no_documents_give_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder(spark, tmp_path / "in", [], [])).count() == 0
