"""Token counts that follow edits without encoding whole documents again.

A text is cut at white space into leaves of about a thousand characters. Its segment tree holds the
number of tokens of each leaf and, above, the sums of pairs up to the count of the whole text. An edit
encodes only the leaves that it touches, and the next one where the edit removed the white space
between them, and then updates the sums on the way to the root.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nomina.llm.encode import TextEncoder, encoder
from nomina.llm.storage import Scratch
from nomina.llm.words import slices

LEAF_CHARS = 1000
_GAP = re.compile("[\x20\x09-\x0d]")


def _leaves(text: str) -> list[str]:
    """Cut a text; every leaf but the last ends with white space."""
    out, begin = [], 0
    while begin < len(text):
        gap = _GAP.search(text, begin + LEAF_CHARS)
        end = gap.end() if gap else len(text)
        out.append(text[begin:end])
        begin = end
    return out or [""]


def _sum_tree(leaves: np.ndarray) -> np.ndarray:
    """Sums in heap order: node k is the sum of nodes 2k and 2k + 1; node 1 is the root."""
    width = 1 << max(0, int(len(leaves) - 1).bit_length())
    tree = np.zeros(2 * width, dtype=np.int32)
    tree[width : width + len(leaves)] = leaves
    while width > 1:
        tree[width // 2 : width] = tree[width : 2 * width].reshape(-1, 2).sum(axis=1)
        width //= 2
    return tree


def _tree_builder(tokenizer: str):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                cut = [_leaves(text or "") for text in batch.column("text").to_pylist()]
                offsets = encoder(tokenizer).encode(pa.array([leaf for leaves in cut for leaf in leaves], pa.large_string()))[1]
                ends = np.cumsum([0, *map(len, cut)])
                trees = [_sum_tree(np.diff(offsets[a : b + 1])) for a, b in zip(ends, ends[1:])]
                sizes = [[len(leaf) for leaf in leaves] for leaves in cut]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.list_(pa.int32())), pa.array(trees, pa.list_(pa.int32()))], ["doc_id", "leaf_chars", "tokens"])

    return build


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Segment tree of every whole text: doc_id, leaf_chars and tokens (heap order; tokens[1] is the text's count).

    A null text counts as empty and has no token. Columns other than doc_id and text are ignored. The
    tokenizer must be one that cuts texts at white space.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_tree_builder(tokenizer), "doc_id long, leaf_chars array<int>, tokens array<int>")


def apply_edits(text: str, leaf_chars: list[int], tokens: list[int], edits: list[dict], encode: TextEncoder) -> tuple[np.ndarray, int]:
    """The tree after `edits` (start, end, replacement; in characters of `text`), and the characters encoded.

    Edits are applied from the last to the first, so that all positions are those of the old text.
    Positions beyond the text's end mean its end. Of edits that overlap, the later one keeps its part.
    """
    tree, width = np.array(tokens, dtype=np.int32), len(tokens) // 2
    ends = np.cumsum(leaf_chars)
    now: dict[int, str] = {}
    current = lambda k: now[k] if k in now else text[ends[k] - leaf_chars[k] : ends[k]]
    limit, encoded = len(text), set()
    for edit in sorted(edits, key=lambda e: (e["start"], e["end"]), reverse=True):
        start, end = max(0, min(edit["start"], limit)), max(0, min(edit["end"], limit))
        end, limit = max(start, end), start
        first = min(int(np.searchsorted(ends, start, side="right")), len(ends) - 1)
        last = max(first, min(int(np.searchsorted(ends, end, side="left")), len(ends) - 1))
        head = current(first)[: start - int(ends[first] - leaf_chars[first])]
        changed = head + (edit["replacement"] or "") + current(last)[end - int(ends[last] - leaf_chars[last]) :]
        while last + 1 < len(ends) and not _GAP.match(changed[-1:]):
            last += 1
            changed += current(last)
        now.update({k: "" for k in range(first, last + 1)})
        now[first] = changed
        encoded.update(range(first, last + 1))
    touched = sorted(encoded)
    offsets = encode.encode(pa.array([now[k] for k in touched], pa.large_string()))[1]
    for leaf, count in zip(touched, np.diff(offsets)):
        node, change = width + leaf, int(count) - tree[width + leaf]
        while node:
            tree[node] += change
            node //= 2
    return tree, sum(len(now[k]) for k in touched)


def _editor(tokenizer: str):
    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                rows = [(r["doc_id"], *apply_edits(r["text"] or "", r["leaf_chars"], r["tokens"], r["edits"], encoder(tokenizer))) for r in batch.to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([int(r[1][1]) for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.int64())],
                                                 ["doc_id", "n_tokens", "encoded_chars"])

    return edit


def recount_edited(docs: DataFrame, trees: DataFrame, edits: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts of all documents after `edits` (doc_id, start, end, replacement).

    `docs` holds the texts before the edits and `trees` what `count_tokens` gave for them. Returns
    doc_id, tokens_before, n_tokens and encoded_chars, which is 0 for documents without an edit. Edits
    of unknown documents, or without a start or end, have no effect. A null replacement is a deletion.
    doc_id must be unique.
    """
    scratch = Scratch(docs.sparkSession, "token-counts")
    valid = edits.where("doc_id IS NOT NULL AND start IS NOT NULL AND end IS NOT NULL")
    lists = valid.groupBy("doc_id").agg(F.collect_list(F.struct(*[F.col(c).cast(t).alias(c) for c, t in (("start", "int"), ("end", "int"), ("replacement", "string"))])).alias("edits"))
    trees = scratch.save(trees, "trees")
    edited = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(lists, "doc_id").join(trees, "doc_id")
    counts = edited.mapInArrow(_editor(tokenizer), "doc_id long, n_tokens long, encoded_chars long")
    before = F.element_at("tokens", 2).cast("long").alias("tokens_before")
    return trees.select("doc_id", before).join(counts, "doc_id", "left").select(
        "doc_id", "tokens_before", F.coalesce("n_tokens", "tokens_before").alias("n_tokens"), F.coalesce("encoded_chars", F.lit(0)).alias("encoded_chars"))
