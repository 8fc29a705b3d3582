"""Shards of near equal bytes by a histogram sort, in DataFrame functions only.

Documents are ordered by a hash of their text, then by one of their id, so equal texts stand side by
side and even a text that fills a third of the corpus can be cut. Exact bytes are counted below evenly
spaced keys of that order. Around each wanted boundary the keys are spaced closer, until one of them is
near enough. Only narrow rows of hashes and sizes take part in this; the documents move once, at the end.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from nomina.llm.storage import Scratch

HEAD_BYTES = 16  # a document's share besides its text
# Bytes that one task receives, sorts and numbers; a larger shard is made of several such pieces.
PIECE_BYTES = 512 << 20
# Keys are refined until a boundary is off by less than this share of a piece.
TOLERANCE = 0.01
# Keys tried in one pass over a range of the order: so many, and so many for each boundary in it.
PROBES = 4096
PROBES_A_BOUNDARY = 16
KEYS = 1 << 60


class Cut(NamedTuple):
    """A boundary of the order: documents below it, and how many they are."""

    text_key: int
    id_key: int
    rows: int


class Range(NamedTuple):
    """A range of keys to count in: hashes of ids within one text if `by_id`, else hashes of texts."""

    range: int
    by_id: bool
    low: int
    step: int
    text_key: int
    bytes_before: int
    rows_before: int


def document_size() -> Column:
    """Bytes of a document: its text in UTF-8, and its head."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + HEAD_BYTES).cast("long")


def _keys() -> dict[str, Column]:
    return {"__text_key": F.shiftrightunsigned(F.xxhash64("text"), 4), "__id_key": F.shiftrightunsigned(F.xxhash64("doc_id"), 4)}


def _step(low: int, high: int, boundaries: int) -> int:
    return (high - low) // max(PROBES, PROBES_A_BOUNDARY * boundaries) + 1


def _with_bins(rows: DataFrame, ranges: list[Range]) -> DataFrame:
    """Rows of the given ranges with their bin between two neighbouring keys."""
    small = rows.sparkSession.createDataFrame(ranges, "range int, by_id boolean, low long, step long, text_key long, bytes_before long, rows_before long")
    rows = rows.join(F.broadcast(small.drop("text_key")), "range")  # one row a range, and at most one range a boundary
    return rows.withColumn("bin", F.expr("(if(by_id, __id_key, __text_key) - low) div step"))


def _bins_with_boundaries(binned: DataFrame, piece: float) -> list[Row]:
    """Exact bytes and rows below and in each bin in which boundaries (multiples of `piece`) fall."""
    ends = [f(f"__{c}_key").alias(f"{name}_{c}") for c in ("text", "id") for name, f in (("least", F.min), ("most", F.max))]
    bins = binned.groupBy("range", "bin", "bytes_before", "rows_before").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"), *ends)
    order = Window.partitionBy("range").orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c in ("bytes", "rows"):
        bins = bins.withColumn(f"{c}_until", F.col(f"{c}_before") + F.sum(c).over(order))
    bins = bins.withColumns({"first": F.ceil((F.col("bytes_until") - F.col("bytes")) / piece), "last": F.ceil(F.col("bytes_until") / piece) - 1})
    return bins.where("first <= last").collect()


def find_cuts(rows: DataFrame, total: int, largest: int, pieces: int, scratch: Scratch) -> list[Cut]:
    """Cut the order of `rows` (__text_key, __id_key, size) into pieces whose sizes are nearly equal.

    No cut is further from its place than TOLERANCE or half of the `largest` document. Copies of one text
    are parted only where they would break that.
    """
    piece = total / pieces
    near, apart = TOLERANCE * piece, max(TOLERANCE * piece, largest / 2)
    cuts: dict[int, Cut] = {}
    ranges, turn = [Range(0, False, 0, _step(0, KEYS, pieces), 0, 0, 0)], 0
    rows = rows.withColumn("range", F.lit(0))
    while ranges:
        binned, opened = _with_bins(rows, ranges), []
        for b in _bins_with_boundaries(binned, piece):
            wanted = [i for i in range(max(1, b["first"]), min(pieces - 1, b["last"]) + 1) if i not in cuts]
            within = ranges[b["range"]]
            edges = [(b["bytes_until"] - b["bytes"], within.low + b["bin"] * within.step, b["rows_until"] - b["rows"]),
                     (b["bytes_until"], within.low + (b["bin"] + 1) * within.step, b["rows_until"])]
            one_text = b["least_text"] == b["most_text"]
            open_before = len(opened)
            for i in wanted:
                place, key, below = min(edges, key=lambda edge: abs(edge[0] - i * piece))
                if abs(place - i * piece) <= (apart if one_text else near) or (one_text and b["least_id"] == b["most_id"]):
                    cuts[i] = Cut(within.text_key, key, below) if within.by_id else Cut(key, 0, below)
                elif len(opened) == open_before:
                    low, high = (b["least_id"], b["most_id"]) if one_text else (b["least_text"], b["most_text"])
                    new = Range(len(opened), one_text, low, _step(low, high, len(wanted)), b["least_text"], edges[0][0], edges[0][2])
                    opened.append((b["range"], b["bin"], new))
        if opened:
            names = rows.sparkSession.createDataFrame([(old, place, new.range) for old, place, new in opened], "range int, bin long, next int")
            inner = binned.join(F.broadcast(names), ["range", "bin"]).select("__text_key", "__id_key", "size", F.col("next").alias("range"))
            turn += 1
            rows = scratch.save(inner, f"open-{turn}")
        ranges = [new for *_, new in opened]
    return [cuts[i] for i in sorted(cuts)]


def _with_piece(docs: DataFrame, cuts: list[Cut]) -> DataFrame:
    """Add the number of each document's piece: the cuts at or below its keys, counted in two steps."""
    if not cuts:
        return docs.withColumn("__piece", F.lit(0))
    width = max(1, round(len(cuts) ** 0.5))
    blocks = [[{"t": c.text_key, "i": c.id_key} for c in cuts[k : k + width]] for k in range(0, len(cuts), width)]
    table = F.from_json(F.lit(json.dumps(blocks)), "array<array<struct<t: long, i: long>>>")
    own = F.struct(F.col("__text_key").alias("t"), F.col("__id_key").alias("i"))
    docs = docs.withColumn("__block", F.size(F.filter(table, lambda b: b[0] <= own)) - 1)
    inside = F.size(F.filter(F.get(table, F.col("__block")), lambda c: c <= own))
    return docs.withColumn("__piece", F.when(F.col("__block") < 0, 0).otherwise(F.col("__block") * width + inside))


def shard_by_bytes(docs: DataFrame, shards: int, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Deal documents into shards of nearly equal bytes.

    `docs` has doc_id, text and any other columns. Returns them all with `shard` (from 0) and `slot`, the
    gapless place in the shard from 0, in place of columns of these names. Equal texts share a shard
    unless a boundary would be too far off. A null text counts as an empty one. Rows that are equal in
    doc_id and text can't be told apart and stay in one piece. With fewer documents than shards, or with
    documents larger than a shard, some shards stay empty; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "byte-shards")
    rows = scratch.save(docs.withColumns(_keys()).select("__text_key", "__id_key", document_size().alias("size")), "sizes")
    total, largest = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    in_shard = max(1, -(-total // (shards * piece_bytes)))
    pieces = shards * in_shard
    cuts = find_cuts(rows, total, largest, pieces, scratch) if total else []
    starts = [0, *[c.rows for c in cuts]]
    before = F.from_json(F.lit(json.dumps([s - starts[k - k % in_shard] for k, s in enumerate(starts)])), "array<long>")

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    placed = _with_piece(docs.select(*kept).withColumns(_keys()), cuts).repartitionById(pieces, "__piece")
    number = F.row_number().over(Window.partitionBy("__piece").orderBy("__text_key", "__id_key")) - 1
    return placed.select(*kept, F.floor(F.col("__piece") / in_shard).cast("int").alias("shard"), (number + F.get(before, F.col("__piece"))).alias("slot"))
