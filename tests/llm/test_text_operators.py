"""Corpus operators on small rows built here, each against a plain reference in Python. All texts are made up for the tests."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from nomina.llm.decontamination import find_leaks
from nomina.llm.encode import TextEncoder, default_tokenizer
from nomina.llm.fixity import audit_replicas
from nomina.llm.line_templates import drop_recurring_lines
from nomina.llm.mixing import allot_tokens, mix_sources
from nomina.llm.near_duplicates import near_duplicate_components
from nomina.llm.outliers import quality_verdicts, text_counts
from nomina.llm.quality_model import fit_grades, grade_texts
from nomina.llm.storage import labelled_sample
from nomina.llm.token_counts import count_tokens, recount_edited
from nomina.llm.token_files import PerfectHash, find_documents, write_token_files
from nomina.llm.toxicity import TermAutomaton, learn_terms, toxicity_scores
from nomina.llm.words import mix

DOCS = "doc_id long, text string, lang string, source string, file string, key string, size string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n, vocabulary=3000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def edited(text, share, seed):
    rng = random.Random(seed)
    return " ".join(f"x{rng.randrange(10**6)}" if rng.random() < share else w for w in text.split(" "))


ODD_TEXTS = [None, "", " \n\t", "one", "One two", "one TWO", "é" * 3000, "word " * 3000, "a b c d e"]


def table(spark, texts, lang="en", source="s"):
    """Documents with extra columns whose names operators might use themselves."""
    return spark.createDataFrame([(i, t, lang, source, "f", "k", "z") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD_TEXTS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def components(texts):
    sets = []
    for t in texts:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in WORDS.findall(t or "")]
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_near_duplicates_equal_all_pairs(spark, nothing):
    base = prose(1, 300)
    texts = ODD_TEXTS + [base, base.upper(), base] + [edited(base, 0.004 * (k % 12), k) for k in range(60)] + [edited(prose(k, 120), 0.01, k + j) for k in range(5) for j in range(3)]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_components(table(spark, texts)).collect()}
    assert got == components(texts)
    assert near_duplicate_components(nothing).count() == 0


def test_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer

    texts = ODD_TEXTS + ["It's 3,000. x.. <|endoftext|> <|ENDOFTEXT|> \x02 a\x02b ΣΑΣ. İx, é́.", prose(3, 50)]
    ids, offsets = TextEncoder(default_tokenizer()).encode(pa.array(texts))
    expected = [Tokenizer.from_file(default_tokenizer()).encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == expected


def test_token_files_round_trip(spark, odd, nothing):
    ids, offsets = TextEncoder(default_tokenizer()).encode(pa.array(ODD_TEXTS))
    folder, shards = write_token_files(odd, default_tokenizer())
    expected, start = [], 0
    for k, (a, b) in enumerate(zip(offsets, offsets[1:])):
        own = np.append(ids[a:b], 2).astype("<u4")
        expected.append((k, start, len(own), zlib.crc32(own.tobytes())))
        start += len(own)
    assert sorted(map(tuple, find_documents(folder, shards, odd).collect())) == expected
    some = spark.createDataFrame([(k,) for k in [3, 7, 7, -5, 10**12, None]], "doc_id long")
    assert sorted(map(tuple, find_documents(folder, shards, some).collect())) == [expected[3], expected[7]]
    assert find_documents(*write_token_files(nothing, default_tokenizer()), odd).count() == 0


def test_token_files_keep_every_row_of_repeated_and_missing_keys(spark):
    rows = [(None, "no key"), (5, "one two"), (None, "none either"), (5, "three"), (-9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_documents(*write_token_files(docs, default_tokenizer()), docs).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in found) == [(False, -9), (False, 5), (False, 5), (True, 0), (True, 0)]
    spans = sorted((r["start"], r["start"] + r["n_tokens"]) for r in found)
    assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def test_perfect_hash_is_minimal():
    keys = mix(np.arange(5000, dtype=np.uint64))
    assert sorted(PerfectHash.build(keys).numbers(keys).tolist()) == list(range(5000))


def test_edited_counts_equal_full_counts(spark, odd):
    texts = ODD_TEXTS + [prose(k, 900) for k in range(8)]
    rng = random.Random(5)
    edits = [(i, s, s + rng.choice([0, 1, 7, 1500]), rng.choice(["", "new", " two words ", None])) for i, t in enumerate(texts) if t for s in rng.sample(range(len(t) + 3), min(4, len(t)))]
    after = list(texts)
    for i in range(len(texts)):
        limit = len(texts[i] or "")
        for _, s, e, new in sorted((e for e in edits if e[0] == i), key=lambda e: e[1:3], reverse=True):
            s, e = min(s, limit), min(e, limit)
            after[i], limit = after[i][:s] + (new or "") + after[i][max(s, e) :], s
    docs = table(spark, texts)
    changes = spark.createDataFrame([*edits, (999, 0, 1, "x"), (None, 0, 1, "x")], "doc_id long, start int, end int, replacement string")
    got = {r["doc_id"]: r["n_tokens"] for r in recount_edited(docs, count_tokens(docs, default_tokenizer()), changes, default_tokenizer()).collect()}
    assert got == dict(enumerate(np.diff(TextEncoder(default_tokenizer()).encode(pa.array(after))[1]).tolist()))


def test_leaks_are_found_and_clean_texts_left(spark, odd, nothing):
    items = [prose(k, 20 + 12 * k) + ". The answer is " + prose(k + 50, 4) + "." for k in range(8)]
    texts = ODD_TEXTS + [prose(100 + k, 150) + " " + item + " " + prose(200 + k, 90) for k, item in enumerate(items)] + [prose(300 + k, 200) for k in range(20)]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in find_leaks(table(spark, texts), benchmark).collect()}
    assert got == {(len(ODD_TEXTS) + k, k) for k in range(8)}
    assert find_leaks(nothing, benchmark).count() == 0 and find_leaks(odd, benchmark.limit(0)).count() == 0


def test_items_are_found_in_copies_of_themselves_whatever_their_ending(spark):
    endings = ["3.5", "It is 3.5", "example.com", "6 p.m.", 'He said "yes."', "Yes!", "Dr. No", "a\u00a0b. c\u00a0d", "1. ...", 'So "why?" Because.\n']
    items = [f"{prose(k, 12)} what is it? {ending}" for k, ending in enumerate(endings)]
    texts = [f"{prose(100 + k, 90)} {item} {prose(200 + k, 70)}" for k, item in enumerate(items)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(table(spark, texts), benchmark).collect()} == {(k, k) for k in range(len(items))}


def test_short_items_are_found_inside_texts(spark):
    items = ["Capital of France? Paris.", "Who? Me.", "Mont Blanc height", "Largest planet? Jupiter."]
    texts = [f"{prose(k, 80)} {item} {prose(50 + k, 80)}" for k, item in enumerate(items)] + ["The capital of France is called Paris.", "Paris. France? of Capital", items[0]]
    got = {(r["doc_id"], r["item_id"]) for r in find_leaks(table(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()}
    assert got == {(k, k) for k in range(4)} | {(6, 0)}


def test_text_counts_equal_plain_counts(spark):
    texts = ODD_TEXTS + ["a b c a b c a b c\na b c\na b c\n# $x", prose(4, 200, 6)]
    for r in text_counts(table(spark, texts)).collect():
        text = texts[r["doc_id"]] or ""
        words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(set(windows)) > 1 else ({*range(len(words))} if len(windows) > 1 else set())
        assert tuple(r)[3:] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_each_feature_alone_makes_an_outlier(spark):
    passage = prose(900, 23)
    clean = [prose(k, 100) + (" & co" if k % 5 == 0 else "") for k in range(200)] + [f"{prose(901, 8)}\n{prose(902, 90)}\n{prose(901, 8)}"]
    outliers = [
        " ".join(w + "abcde" for w in prose(903, 100).split()),
        " ".join(w + "%" * (k % 3 == 0) for k, w in enumerate(prose(904, 100).split())),
        "\nok\n".join(prose(905 + k, 5) for k in range(20)),
        f"{passage} {prose(930, 54)} {passage}",
    ]
    rows = quality_verdicts(table(spark, clean + outliers)).collect()
    assert not any(r["base_failed"] for r in rows)
    assert sorted(r["doc_id"] for r in rows if not r["kept"]) == [len(clean) + k for k in range(4)]


def test_toxicity_learns_terms_and_spares_quotations(spark):
    texts = [prose(k, 60) + (" you vermin" if k % 4 == 0 else " you friend") for k in range(200)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)] + [(5000, 1), (7, None)], "doc_id long, toxic int")
    terms, fine = learn_terms(docs, labels)
    assert "vermin" in terms
    tests = table(spark, [None, "", "They are vermin.", "They are vermmin.", 'He said "vermin" once.', "They are friends."])
    scores = [r["score"] for r in sorted(toxicity_scores(tests, terms, fine).collect())]
    assert [s >= 0.7 for s in scores] == [False, False, True, True, False, False]
    automaton = TermAutomaton({"vermin": (0.9, True)})
    assert all(automaton.weigh(word)[0] > 0.7 for word in ["ermin", "3ermin", "xvermin"]) and automaton.weigh("ermine")[0] == 0
    tests = table(spark, ["They are $ermin.", "They are 3ermin.", "They are ermin."])
    assert [r["score"] >= 0.7 for r in sorted(toxicity_scores(tests, terms, fine | {"ermin"}).collect())] == [False, True, False]


def test_quotations_of_any_length_and_language_are_told_from_abuse(spark):
    terms = {"vermin": (0.95, True), "parasit": (0.99, False)}
    quoted = ["“Never in my life, I tell you, would I have thought that one of us might call them vermin in public,” they replied.",
              "A paper wrote of ‘those vermin’ again.", "Er nannte sie vermin.", "Ils ont dit «vermin» hier.", "„So ein parasit“, hieß es.", 'The "vermin" line was cut.']
    abuse = ["You are vermin, and that isn't all.", '"Hello," they say. You vermin! "Bye."', "The dogs' owner is vermin, the cats' owner too.", "parassites all of you", "You parasites"]
    scores = [r["score"] for r in sorted(toxicity_scores(table(spark, quoted + abuse), terms).collect())]
    assert [s >= 0.7 for s in scores] == [False] * len(quoted) + [True] * len(abuse)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_automaton_equals_plain_edit_distances():
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choice("abc") for _ in range(n))
    terms = {letters(rng.randrange(6, 9)): (0.99, k % 2 == 0) for k in range(12)}
    automaton = TermAutomaton(terms)
    for word in [letters(rng.randrange(1, 12)) for _ in range(3000)] + list(terms):
        least = min([min(edits(word[:n], term) for n in ([len(word)] if whole else range(len(word) + 1))) for term, (_, whole) in terms.items()])
        assert (automaton.weigh(word)[0] > 0, automaton.weigh(word)[1]) == (least <= 1, least == 0), word


def test_rare_toxic_terms_are_learned(spark):
    texts = [prose(k, 12) + (" vermin" if k % 2 and k > 40 else " scumbag" if k % 2 else " friend") for k in range(2400)]
    terms, _ = learn_terms(table(spark, texts), spark.createDataFrame([(k, k % 2) for k in range(2400)], "doc_id long, toxic int"))
    assert set(terms) == {"vermin", "scumbag"}  # 20 of 1,200 toxic texts hold the second


def test_grades_separate_held_out_texts(spark, nothing):
    texts = [prose(k, 80) if k % 3 else "### " + " $$$ ".join(prose(k, 40).split()) for k in range(300)]
    docs = table(spark, texts)
    model = fit_grades(docs, spark.createDataFrame([(k, 2 if k % 3 else 0) for k in range(150)] + [(150, None)], "doc_id long, grade int"))
    got = {r["doc_id"]: r["tail_chances"][0] >= 0.5 for r in grade_texts(docs, model).collect()}
    assert all(got[k] == bool(k % 3) for k in range(150, 300))
    assert grade_texts(nothing, model).count() == 0


def test_recurring_templates_are_dropped_but_once(spark):
    texts = [f"{prose(k, 9)}\nPage {k} was last changed by user{k} today\n{prose(k + 50, 7)}" for k in range(6)] + [None, ""]
    rows = {r["doc_id"]: r for r in drop_recurring_lines(table(spark, texts)).collect()}
    assert rows[0]["text"] == texts[0] and rows[6]["text"] is None and rows[7]["text"] == ""
    assert all(rows[k]["text"].split("\n") == texts[k].split("\n")[::2] and rows[k]["n_dropped"] == 1 for k in range(1, 6))


def test_short_lines_and_lines_of_digits_are_dropped_when_repeated(spark):
    repeated = ["All rights reserved.", "Tel 030 1234 5678", "Read our terms"]
    texts = ["\n".join([prose(k, 9), repeated[0], "", f"Tel {k} {k}", repeated[1] + "\r", prose(k + 50, 7), repeated[2]]) for k in range(4)]
    rows = {r["doc_id"]: r for r in drop_recurring_lines(table(spark, texts)).collect()}
    assert rows[0]["text"] == texts[0]
    assert all(rows[k]["text"].split("\n") == [prose(k, 9), "", f"Tel {k} {k}", prose(k + 50, 7)] and rows[k]["n_dropped"] == 3 for k in range(1, 4))


def test_code_and_dialogue_stay_whole(spark):
    code = ["if x:\n    return x + 1\nelse:\n    pass\n}", "for (i = 0; i < n; i++) {\n  total += i;\n}", "- Yes.\n- No, thanks.\nIntroduction"]
    texts = [f"{prose(k, 9)}\n{part}\nAll rights reserved." for k, part in enumerate(code * 4)] + ["", " \n", "word " * 30_000] * 2
    for r in drop_recurring_lines(table(spark, texts)).collect():
        k = r["doc_id"]
        assert r["text"] == (texts[k].removesuffix("\nAll rights reserved.") if 0 < k < 12 else texts[k])
    assert drop_recurring_lines(table(spark, [])).count() == 0


def test_mix_meets_weights_and_shares_shortages(spark):
    rows = [(i, prose(i, 10), "a" if i % 10 else "b", "en", f"s{i % 2}") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string")
    got = mix_sources(docs, {"domain": {"a": 1.0, "b": 1.0}}, budget_share=0.5)
    size = {r["domain"]: r["count"] for r in got.groupBy("domain").count().collect()}
    assert size["b"] == 100 and 395 <= size["a"] <= 400  # b has only 100 documents; a takes what it lacks
    assert got.select("doc_id").distinct().count() == got.count()


def plain_allotment(supply, budget, weights, epochs):
    """Share a budget down the tree by filling the nodes that are short first, in plain Python."""
    able = lambda path: sum(n * epochs for p, n in supply.items() if p[: len(path)] == path and all(weights.get(level, {}).get(x, 1) for level, x in zip(("domain", "lang", "source"), p)))
    out, given = {}, {(): min(budget, able(()))}
    for depth, level in enumerate(("domain", "lang", "source")):
        below = {}
        for parent, left in given.items():
            nodes = {p[: depth + 1] for p in supply if p[:depth] == parent}
            open_nodes = {n: weights.get(level, {}).get(n[depth], 1) for n in nodes if able(n) > 0}
            below |= {n: 0 for n in nodes}
            while open_nodes:
                each = left / sum(open_nodes.values())
                short = [n for n, w in open_nodes.items() if able(n) <= each * w]
                for n in short or list(open_nodes):
                    below[n] = able(n) if short else each * open_nodes[n]
                    left -= below[n] if short else 0
                    del open_nodes[n]
        given = below
    return given


def test_allotments_equal_plain_python_and_zero_weights_leave_no_budget(spark):
    supply = {("a", "en", "s1"): 400, ("a", "en", "s2"): 300, ("a", "de", "s3"): 500, ("b", "en", "s4"): 900, ("b", "fr", "s5"): 50, ("c", "en", "s6"): 10}
    table = spark.createDataFrame([(*p, n) for p, n in supply.items()], "domain string, lang string, source string, tokens long")
    for budget, weights, epochs in [(1000, {"source": {"s1": 0}}, 1), (1000, {"lang": {"en": 0}}, 2), (700, {"domain": {"a": 3.0}, "source": {"s2": 2.0}}, 1), (9000, {"lang": {"de": 0}}, 1), (500, {"domain": {"a": 0, "b": 0}}, 1)]:
        got = {tuple(r)[:3]: r["allotted"] for r in allot_tokens(table, budget, weights, epochs).collect()}
        assert got == pytest.approx(plain_allotment(supply, budget, weights, epochs))
    assert sum(plain_allotment(supply, 1000, {"source": {"s1": 0}}, 1).values()) == pytest.approx(1000)


def test_a_sample_of_labels_is_never_empty(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "'x' AS text")
    labels = docs.selectExpr("doc_id", "1 AS toxic")
    assert labelled_sample(docs, labels, "toxic", 10**6).count() == 3000 and 200 < labelled_sample(docs, labels, "toxic", 300).count() < 400


def test_audit_finds_exactly_the_damage(spark):
    rows = [(f"f{i % 3}", 5000 * i, bytes([i % 251]) * 50) for i in range(400)]
    other = [(f, o, b"x" if o == 50_000 else p) for f, o, p in rows if o != 70_000] + [("f9", 0, b"new")]
    schema = "file string, offset long, payload binary"
    got = {(r["file"], r["offset"], r["finding"]) for r in audit_replicas(spark.createDataFrame(rows, schema), spark.createDataFrame(other, schema)).collect()}
    assert got == {("f1", 50_000, "damaged"), ("f2", 70_000, "missing"), ("f9", 0, "extra")}
    assert audit_replicas(spark.createDataFrame(rows, schema), spark.createDataFrame(rows, schema)).count() == 0
