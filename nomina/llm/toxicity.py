"""Toxicity scores from a learned lexicon, matched with misspellings and weighed by context.

The lexicon is learned from labelled texts: words and word stems that toxic texts use and others
don't. It is kept as a trie. A word of a text is run through the intersection of that trie with a
Levenshtein automaton, whose states are built when first needed, so each word costs one step a
character. A term between quotation marks or after a word of reporting counts for less than one that
is used against somebody.
"""

from __future__ import annotations

import functools
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nomina.llm.storage import labelled_sample
from nomina.llm.words import shingle_hashes, slices, word_hashes

SAMPLE_TEXTS = 12_000  # most labelled texts that the lexicon is learned from
LEAST_TERM = 4  # letters
FUZZY_TERM = 5  # shorter terms must match exactly
SURE_STEM = 0.98  # weight from which a stem may be misspelled; near a rarer one lie many other words
LEAST_ODDS = 20  # times likelier in toxic texts
LEAST_TEXTS = 3  # toxic texts that use a term
MOST_CHANCE = 0.01  # that any term is in the lexicon by coincidence
REPORTING_WORDS = 2  # words before a term that may tell who used it
QUOTED = 0.25  # weight of a quoted term
MISSPELLED = 0.9
NO_TERM = 0.02  # score of a text without a term
TOXIC_SCORE = 0.7
MARKS = ".,;:!?\"'()[]{}*#$%&|<>“”„«»‘’‚‹›…-_"
QUOTES = "\"'“”„«»‘’‚‹›"
# Words that name or report what others say, in English, German, French and Spanish.
REPORTING = frozenset("""
    said says called quote quoted quoting wrote word words term
    sagte sagt nannte nennt genannt schrieb zitat zitierte wort wörter begriff
    dit disait appelé appelait écrit citation cité mot mots terme
    dijo dice llamó llamado escribió cita citó palabra palabras término
""".split())
_REPORTING = pa.array(sorted(REPORTING))
WORDS_KEPT = 500_000


class TermAutomaton:
    """Deterministic automaton of a lexicon's trie and one allowed edit.

    `terms` maps a term to (weight, whole): a whole term must be the whole word, with at most one
    letter added, left out or changed; any other term is a stem that the word must
    begin with, and a sure one may be spelled with one such edit. A state is the set of trie nodes that the letters so far can lead to, with the edits
    spent on the way.
    """

    def __init__(self, terms: dict[str, tuple[float, bool]]):
        self._children: list[dict[str, int]] = [{}]
        self._whole: dict[int, tuple[float, bool]] = {}
        self._stem: dict[int, tuple[float, bool]] = {}
        for term, (weight, whole) in terms.items():
            node = 0
            for letter in term:
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                node = self._children[node][letter]
            if whole:
                self._whole[node] = (weight, len(term) >= FUZZY_TERM)
            else:
                self._stem[node] = (weight, len(term) > FUZZY_TERM and weight >= SURE_STEM)
        self._states: dict[frozenset, dict[str, frozenset]] = {}
        self._start = frozenset([(0, 0)])

    def _step(self, state: frozenset, letter: str) -> frozenset:
        after = set()
        for node, edits in state:
            children = self._children[node]
            if letter in children:
                after.add((children[letter], edits))
            if not edits:
                after.add((node, 1))  # the letter was added
                after.update((child, 1) for child in children.values())  # it was changed
                after.update((self._children[child][letter], 1) for child in children.values() if letter in self._children[child])  # one was left out
        return frozenset(after)

    def weigh(self, word: str) -> tuple[float, bool]:
        """Weight of the best term that `word` is, and whether it is spelled exactly; 0 for no term."""
        state, exact, near = self._start, 0.0, 0.0
        for letter in word:
            row = self._states.setdefault(state, {})
            state = row[letter] if letter in row else row.setdefault(letter, self._step(state, letter))
            if not state:
                break
            for node, edits in state:
                if node in self._stem:
                    weight, fuzzy = self._stem[node]
                    exact, near = (exact, max(near, weight * fuzzy)) if edits else (max(exact, weight), near)
        exact = max([exact, *(self._whole[n][0] for n, edits in state if not edits and n in self._whole)])
        if exact:
            return exact, True
        ends = {n for n, _ in state} | {child for n, edits in state if not edits for child in self._children[n].values()}
        found = (terms[n] for terms in (self._whole, self._stem) for n in ends if n in terms)
        return MISSPELLED * max([near, *(weight for weight, fuzzy in found if fuzzy)]), False


def _training_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each text, and its least shingle hash, which near copies share."""
    for whole in batches:
        for batch in slices(whole, "text"):
            shingles, offsets = shingle_hashes(*word_hashes(batch.column("text")))
            least = [int(shingles[a:b].min()) >> 1 if b > a else 0 for a, b in zip(offsets, offsets[1:])]
            words = [sorted(set(_plain(pa.array((text or "").split())).to_pylist())) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(least, pa.int64()), batch.column("toxic"), pa.array(words, pa.list_(pa.string()))], ["kin", "toxic", "words"])


def _plain(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words.cast(pa.string()), MARKS))


def _coincidence(toxic: int, other: int, share: float) -> float:
    """Chance that of all uses of a word at least `toxic` fall on toxic texts, if these had no more than their `share`."""
    n = toxic + other
    log_ways = lambda k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    return sum(math.exp(log_ways(k) + k * math.log(share) + (n - k) * math.log1p(-share)) for k in range(toxic, n + 1))


def _misspelled(automaton: TermAutomaton, word: str) -> bool:
    weight, exact = automaton.weigh(word)
    return weight > 0 and not exact


def learn_terms(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, tuple[float, bool]], frozenset[str]]:
    """Learn a lexicon from the texts of `docs` that `labels` (doc_id, toxic 0 or 1) marks.

    About SAMPLE_TEXTS texts count at most, chosen by a hash of doc_id; of near copies one. Returns the
    terms for `TermAutomaton`, and the words of texts that aren't toxic which would pass as
    misspelled terms. Rows with a null label or text are left out; without toxic texts, or without
    others, there are no terms.
    """
    rows = labelled_sample(docs, labels.select("doc_id", F.col("toxic").cast("int")), "toxic", SAMPLE_TEXTS)
    texts = rows.mapInArrow(_training_words, "kin long, toxic int, words array<string>").dropDuplicates(["kin", "toxic"]).persist()
    sizes = {r.toxic: r.texts for r in texts.groupBy("toxic").agg(F.count("*").alias("texts")).collect()}
    counts = texts.select("toxic", F.explode("words").alias("word")).where(F.length("word") >= LEAST_TERM).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other")).toArrow()
    texts.unpersist()
    if not sizes.get(1) or not sizes.get(0):
        return {}, frozenset()
    words = list(zip(*(counts.column(c).to_pylist() for c in ("word", "toxic", "other"))))
    odds = lambda toxic, other: (toxic + 0.5) / (sizes[1] + 1) / ((other + 0.5) / (sizes[0] + 1))
    begins: dict[str, list[float]] = defaultdict(lambda: [0, 0, 0])
    for word, toxic, other in words:
        for size in range(LEAST_TERM, min(len(word), 12) + 1):
            sums = begins[word[:size]]
            sums[0] += toxic
            sums[1] += other
        begins[word][2] += toxic
    share, most = sizes[1] / (sizes[0] + sizes[1]), MOST_CHANCE / max(1, len(begins))  # each beginning is a test of its own
    terms: dict[str, tuple[float, bool]] = {}
    found = {b for b, (toxic, other, _) in begins.items() if toxic >= LEAST_TEXTS and odds(toxic, other) >= LEAST_ODDS and _coincidence(toxic, other, share) <= most}
    longer: dict[str, list[str]] = defaultdict(list)
    for begin in found:
        longer[begin[:-1]].append(begin)
    for begin in found:
        if begin[:-1] in found:
            continue
        while nexts := [b for b in longer.get(begin, []) if begins[b][0] >= 0.9 * begins[begin][0]]:
            begin = nexts[0]
        toxic, other, ending = begins[begin]
        terms[begin] = (((toxic + 1) / (toxic + other + 1.1)) ** 3, ending >= 0.9 * toxic)  # a term that other texts use too needs company
    automaton = TermAutomaton(terms)
    fine = frozenset(w for w, toxic, other in words if other and odds(toxic, other) < LEAST_ODDS and _misspelled(automaton, w))
    return terms, fine


@functools.lru_cache(maxsize=2)
def _matcher(terms: tuple, fine: frozenset[str]):
    return TermAutomaton(dict(terms)), {}


def _scorer(terms: tuple, fine: frozenset[str]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, known = _matcher(terms, fine)
        for whole in batches:
            for batch in slices(whole, "text"):
                split = pc.ascii_split_whitespace(pc.fill_null(batch.column("text").cast(pa.large_string()), ""))
                coded = split.flatten().dictionary_encode()
                plain = _plain(coded.dictionary).to_pylist()
                if len(known) > WORDS_KEPT:
                    known.clear()
                for word in plain:
                    if word not in known:
                        known[word] = 0.0 if len(word) < LEAST_TERM or word in fine else automaton.weigh(word)[0]
                weights = np.fromiter(map(known.__getitem__, plain), float, len(plain))
                places = np.asarray(coded.indices)
                offsets = np.asarray(split.offsets) - split.offsets[0].as_py()
                clean = np.zeros(batch.num_rows)
                hits = np.flatnonzero(weights[places] > 0)
                own = np.searchsorted(offsets, hits, side="right") - 1
                if len(hits):
                    reported = np.asarray(pc.is_in(_plain(coded.dictionary), _REPORTING))[places]
                    cited = _quoted(coded.dictionary, places, offsets, hits, own)
                    for back in range(1, REPORTING_WORDS + 1):
                        cited |= (hits - back >= offsets[own]) & reported[hits - back]
                    weight = weights[places[hits]] * np.where(cited, QUOTED, 1)
                    clean = np.bincount(own, np.log1p(-np.minimum(weight, 0.999)), minlength=batch.num_rows)
                scores = 1 - (1 - NO_TERM) * np.exp(clean)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array(np.bincount(own, minlength=batch.num_rows))], ["doc_id", "score", "n_terms"])

    return score


def _quoted(words: pa.Array, places: np.ndarray, offsets: np.ndarray, hits: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Whether each hit stands in a quotation of its text, however long.

    A mark at the front of a word opens a quotation and one at the end closes it, whatever the language's
    marks; one inside a word is an apostrophe. The last mark up to the hit must open and the next one close.
    """
    opens = np.asarray(pc.match_substring_regex(words, f"^[{re.escape(MARKS)}]*[{QUOTES}]"))[places]
    closes = np.asarray(pc.match_substring_regex(words, f"[{QUOTES}][{re.escape(MARKS)}]*$"))[places]
    at = np.arange(len(places))
    last_open = np.maximum.accumulate(np.where(opens, at, -1))[hits]
    last_close = np.append(-1, np.maximum.accumulate(np.where(closes, at, -1)))[hits]  # before the hit
    next_close = np.minimum.accumulate(np.where(closes, at, len(at))[::-1])[::-1][hits]
    next_open = np.append(np.minimum.accumulate(np.where(opens, at, len(at))[::-1])[::-1], len(at))[hits + 1]
    return (last_open >= offsets[own]) & (last_open > last_close) & (next_close < offsets[own + 1]) & (next_close <= next_open)


def toxicity_scores(docs: DataFrame, terms: dict[str, tuple[float, bool]], fine: frozenset[str] = frozenset()) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1) and n_terms.

    A text's score is the chance that at least one of its terms is abuse. A null or empty text, or
    one without terms, has the least score. Columns other than doc_id and text are ignored; repeated
    rows are scored alike.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_scorer(tuple(sorted(terms.items())), fine), "doc_id long, score double, n_terms long")
