"""Benchmark decontamination: BM25 search of an index of test items with every passage of a corpus.

The test items are the indexed documents and each passage of a text is a query. An item's score is a
share of what the item scores against itself, so one threshold suits items of any length. Searches
skip what cannot reach the threshold, as block-max WAND does: first whole passages, by the greatest
weight that each of their words has in any item; then blocks of items, by the greatest weight in the
block. The rest is scored in full. A hit counts when the text also holds enough of the item's
question and of its answer.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nomina.llm.words import shingle_hashes, slices, word_hashes

LEAST_SCORE = 0.5  # share of the item's score against itself
LEAST_OVERLAP = 0.5  # share of the question's 5-word shingles, and of the answer's words
SHORT_PASSAGE = 64  # words; passages overlap by half
BLOCK_ITEMS = 16
K1, B = 1.2, 0.75
INDEX_BYTES = 32 << 20  # most text of items in one index; larger benchmarks are searched in parts
SHINGLE_WORDS = 5
PASSAGES_AT_ONCE = 1 << 13
BOUNDS_AT_ONCE = 1 << 23  # passages times blocks of items
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# A mark ends a sentence only before white space, so "3.5" and "p.m." stay whole; so does a line break.
SENTENCE_END = re.compile(r"""(?:[.?!]["'”’»)\]]*[\x20\x09-\x0D]|\n)[\x20\x09-\x0D]*""")


@dataclass
class ItemIndex:
    """Inverted index of items whose length suits passages of `passage` words."""

    passage: int
    item_ids: np.ndarray
    terms: np.ndarray  # sorted word hashes
    starts: np.ndarray  # where the postings of each term begin
    items: np.ndarray  # postings: places in item_ids, ascending for each term
    weights: np.ndarray
    term_most: np.ndarray  # greatest weight of each term
    block_starts: np.ndarray
    blocks: np.ndarray  # blocks in which each term occurs, and its greatest weight there
    block_most: np.ndarray
    questions: list[tuple[int, np.ndarray]]  # words of a shingle, and the distinct shingles
    answers: list[np.ndarray]  # distinct words


def _split_item(text: str) -> tuple[str, str]:
    """Question and answer of an item: its last sentence is the answer; where fewer than five words precede it, the whole item is the question.

    Both hold whole words only, as a search finds nothing else.
    """
    spoken = [m.span() for m in re.finditer(r"\w+", text)] or [(0, 0)]
    at = max([0, *(end.end() for end in SENTENCE_END.finditer(text) if spoken[0][0] < end.start() and end.end() < spoken[-1][1])])
    return (text[:at] if len(WORD.findall(text[:at])) >= 5 else text), text[at:]


def build_indexes(items: list[tuple[int, str]]) -> list[ItemIndex]:
    """Index items by length class. Items without a word can't be found and are left out."""
    hashed = [np.asarray(word_hashes(pa.array([text]))[0]) if text else np.zeros(0, np.uint64) for _, text in items]
    held = [i for i, h in enumerate(hashed) if len(h)]
    if not held:
        return []
    distinct = {i: np.unique(hashed[i], return_counts=True) for i in held}
    terms, texts = np.unique(np.concatenate([distinct[i][0] for i in held]), return_counts=True)
    rarity = np.log1p((len(held) - texts + 0.5) / (texts + 0.5))
    mean = sum(len(hashed[i]) for i in held) / len(held)
    classes: dict[int, list[int]] = {}
    for i in held:
        classes.setdefault(max(0, math.ceil(math.log2(len(hashed[i]) / SHORT_PASSAGE))), []).append(i)
    return [_index([(items[i], *distinct[i], len(hashed[i])) for i in group], SHORT_PASSAGE << size, terms, rarity, mean) for size, group in classes.items()]


def _index(group: list, passage: int, terms: np.ndarray, rarity: np.ndarray, mean: float) -> ItemIndex:
    postings = []
    for place, (_, words, counts, length) in enumerate(group):
        at = np.searchsorted(terms, words)
        weight = rarity[at] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * length / mean))
        postings.append(np.stack([at, np.full(len(at), place), weight / weight.sum()]))
    at, item, weight = np.concatenate(postings, axis=1)
    order = np.lexsort((item, at))
    at, item, weight = at[order].astype(np.int64), item[order].astype(np.int64), weight[order]
    own, starts = np.unique(at, return_index=True)
    block_keys, firsts = np.unique(at * len(group) + item // BLOCK_ITEMS, return_index=True)
    parts = [_split_item(text) for (_, text), *_ in group]
    return ItemIndex(
        passage, np.array([i for (i, _), *_ in group], dtype=np.int64), terms[own], np.append(starts, len(at)), item, weight, np.maximum.reduceat(weight, starts),
        np.append(np.searchsorted(block_keys // len(group), own), len(block_keys)), block_keys % len(group), np.maximum.reduceat(weight, firsts),
        [_shingles(word_hashes(pa.array([q]))[0]) for q, _ in parts], [np.unique(word_hashes(pa.array([a]))[0]) for _, a in parts])


def _shingles(words: np.ndarray) -> tuple[int, np.ndarray]:
    """Distinct shingles of a question. One with fewer words than a shingle is a single, shorter one."""
    size = min(SHINGLE_WORDS, len(words))
    return size, np.unique(shingle_hashes(words, np.array([0, len(words)]), size)[0])


def _expand(starts: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all postings of `terms`, and which of the terms each belongs to."""
    sizes = starts[terms + 1] - starts[terms]
    owner = np.repeat(np.arange(len(terms)), sizes)
    return np.repeat(starts[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), owner


def _search(index: ItemIndex, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """(text, item place, score) of every passage and item at or above the least score."""
    term = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    term = np.where(index.terms[term] == words, term, -1)
    most = np.concatenate([[0], np.cumsum(np.where(term >= 0, index.term_most[term], 0))])
    step = index.passage // 2
    counts = np.diff(offsets)
    passages = np.where(counts > 0, np.maximum(-(-counts // step) - 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), passages)
    begin = offsets[text] + step * (np.arange(len(text)) - np.repeat(np.cumsum(passages) - passages, passages))
    end = np.minimum(begin + index.passage, offsets[text + 1])
    able = most[end] - most[begin] >= LEAST_SCORE
    text, begin, end = text[able], begin[able], end[able]
    n_blocks = -(-len(index.item_ids) // BLOCK_ITEMS)
    together = max(1, min(PASSAGES_AT_ONCE, BOUNDS_AT_ONCE // n_blocks))
    for k in range(0, len(text), together):
        t, b, e = (x[k : k + together] for x in (text, begin, end))
        places = np.repeat(b - np.cumsum(e - b) + (e - b), e - b) + np.arange((e - b).sum())
        pairs = np.repeat(np.arange(len(b)), e - b) * (len(index.terms) + 1) + term[places] + 1
        pairs = np.unique(pairs[term[places] >= 0])  # distinct words of each passage
        passage, word = np.divmod(pairs, len(index.terms) + 1)
        word -= 1
        bound = np.bincount(passage, index.term_most[word], minlength=len(b))
        keep = bound[passage] >= LEAST_SCORE
        passage, word = passage[keep], word[keep]
        at, owner = _expand(index.block_starts, word)
        bound = np.bincount(passage[owner] * n_blocks + index.blocks[at], index.block_most[at], minlength=len(b) * n_blocks)
        open_blocks = bound >= LEAST_SCORE
        hopeful = open_blocks.reshape(len(b), n_blocks).any(axis=1)[passage]
        passage, word = passage[hopeful], word[hopeful]
        at, owner = _expand(index.starts, word)
        inside = open_blocks[passage[owner] * n_blocks + index.items[at] // BLOCK_ITEMS]
        pair, which = np.unique(passage[owner[inside]] * len(index.item_ids) + index.items[at[inside]], return_inverse=True)
        score = np.bincount(which, index.weights[at[inside]], minlength=len(pair))
        for p, s in zip(pair[score >= LEAST_SCORE].tolist(), score[score >= LEAST_SCORE].tolist()):
            yield int(t[p // len(index.item_ids)]), p % len(index.item_ids), s


def _searcher(indexes: list[ItemIndex]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                words, offsets = word_hashes(batch.column("text"))
                best: dict[tuple[int, int, int], float] = {}
                for n, index in enumerate(indexes):
                    for text, item, score in _search(index, words, offsets):
                        best[text, n, item] = max(score, best.get((text, n, item), 0))
                rows: list[tuple] = []
                held: dict[tuple[int, int], np.ndarray] = {}
                for (text, n, item), score in best.items():
                    own = words[offsets[text] : offsets[text + 1]]
                    (size, question), answer = indexes[n].questions[item], indexes[n].answers[item]
                    if (text, size) not in held:
                        held[text, size] = shingle_hashes(own, np.array([0, len(own)]), size)[0]
                    rows.append((batch.column("doc_id")[text].as_py(), int(indexes[n].item_ids[item]), score, float(np.isin(question, held[text, size]).mean()), float(np.isin(answer, own).mean())))
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), *[pa.float64()] * 3])],
                                                 ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Texts that hold test items.

    `docs` has doc_id and text, `benchmark` item_id and text; other columns are ignored. Returns
    doc_id, item_id, score (best passage), question_overlap and answer_overlap for every text and item
    that pass the three thresholds. Null and empty texts and items are never found. An item of fewer than
    five words is found where all its words stand in a row. Repeated items and texts give repeated rows. The items are sent to all executors in parts of bounded size, and each
    part is one pass over the texts; without items there is no result row.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = None
    parts = 1 + size // INDEX_BYTES
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        indexes = build_indexes(list(zip(own.column("item_id").to_pylist(), own.column("text").to_pylist())))
        hits = rows.mapInArrow(_searcher(indexes), "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
        found = hits if found is None else found.union(hits)
    return found.where((F.col("question_overlap") >= LEAST_OVERLAP) & (F.col("answer_overlap") >= LEAST_OVERLAP))
