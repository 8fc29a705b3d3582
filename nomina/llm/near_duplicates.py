"""Near-duplicate documents by tensored MinHash tables, with every link confirmed on full shingle sets.

Two documents are linked when their sets of distinct 5-word shingles have a Jaccard similarity of at
least 0.75. Candidates come from 100 hash tables whose keys combine one of 10 left keys with one of
10 right keys (two minimum hashes each), so a document needs 40 minimum hashes instead of 400. Two
texts at the threshold meet in some table with a probability of 0.9995.

No step lists all pairs of a group. Documents with equal sets are one class from the start. In each
table the least edited document of a bucket is compared with the others; what is still unconnected
afterwards is compared in blocks of bounded size, which return links only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nomina.llm.components import connected_components
from nomina.llm.storage import Scratch, broadcast_keys
from nomina.llm.words import mix, shingle_hashes, slices, word_hashes

SHINGLE_WORDS = 5
SIDE_KEYS = 10  # keys on each side; their pairs make SIDE_KEYS ** 2 tables
KEY_HASHES = 2  # minimum hashes in each key
# Links need 100 * shared >= 75 * union, which is 7 * shared >= 3 * (size + size).
SHARED_TIMES, SIZES_TIMES = 7, 3
BLOCK_SHINGLES = 1 << 19


def _shingle_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text of a batch, and their offsets."""
    hashes, offsets = shingle_hashes(*word_hashes(batch.column("text")), SHINGLE_WORDS)
    sets = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), ends


def _minimum_hashes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of minimum hashes for each set; none of the sets may be empty."""
    factors = mix(np.arange(1, 2 * SIDE_KEYS * KEY_HASHES + 1, dtype=np.uint64)) | np.uint64(1)
    return np.stack([np.minimum.reduceat(values * f, offsets[:-1]) for f in factors], axis=1)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            values, offsets = _shingle_sets(batch)
            sizes = np.diff(offsets)
            filled = sizes > 0
            digest = np.zeros((batch.num_rows, 2), dtype=np.uint64)
            keys = np.zeros((batch.num_rows, 2 * SIDE_KEYS), dtype=np.uint64)
            if filled.any():
                own = np.append(offsets[:-1][filled], offsets[-1])
                digest[filled] = np.stack([np.add.reduceat(values, own[:-1]), np.add.reduceat(mix(values), own[:-1])], axis=1)
                least = _minimum_hashes(values, own).reshape(-1, 2 * SIDE_KEYS, KEY_HASHES)
                keys[filled] = mix(least[:, :, 0] + mix(least[:, :, 1]))
            sides = [pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * SIDE_KEYS, pa.array(side.ravel().view(np.int64)))
                     for side in (keys[:, :SIDE_KEYS], keys[:, SIDE_KEYS:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(digest[:, 0].view(np.int64).copy()), pa.array(digest[:, 1].view(np.int64).copy()), *sides],
                ["doc_id", "n_shingles", "digest", "digest2", "left_keys", "right_keys"])


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            values, offsets = _shingle_sets(batch)
            sets = pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], ["id", "shingles"])


def _links_in_block(key: tuple, table: pa.Table) -> pa.Table:
    """Links between the queries of one block and its documents of other components."""
    asks = np.asarray(table.column("asks").combine_chunks())
    ids, labels = (np.asarray(table.column(c).combine_chunks()) for c in ("id", "component"))
    lists = table.column("shingles").combine_chunks()
    offsets = np.asarray(lists.offsets).astype(np.int64)
    values = np.asarray(lists.values)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    sizes = np.diff(offsets)
    vocabulary, place = np.unique(values, return_inverse=True)
    mark = np.zeros(len(vocabulary), dtype=np.int64)
    found = []
    for q in np.flatnonzero(asks):
        mine = place[offsets[q] : offsets[q + 1]]
        mark[mine] = 1
        shared = np.add.reduceat(mark[place], offsets[:-1])
        mark[mine] = 0
        hit = (labels != labels[q]) & ~asks & (SHARED_TIMES * shared >= SIZES_TIMES * (sizes + sizes[q]))
        found += [(ids[q], other) for other in ids[hit]]
    return pa.table({"a": pa.array([f[0] for f in found], pa.int64()), "b": pa.array([f[1] for f in found], pa.int64())})


def _table_keys(signatures: DataFrame) -> DataFrame:
    """One row for each document and table: the pair of a left and a right key."""
    left = signatures.select("id", "right_keys", F.posexplode("left_keys").alias("i", "x"))
    return left.select("id", "i", "x", F.posexplode("right_keys").alias("j", "y")).select(F.xxhash64("i", "j", "x", "y").alias("key"), "id")


def _compare_rest(members: DataFrame, components: DataFrame, sets: DataFrame, scratch: Scratch) -> DataFrame | None:
    """Links between documents that share a bucket but no component yet.

    Documents that share buckets form families. In a family all documents outside its largest
    component are queries against the whole family, dealt into blocks of bounded size.
    """
    labelled = members.join(components.selectExpr("node AS id", "component"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    labelled = scratch.save(labelled.select("key", "id", "component", "n"), "labelled")
    mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("id").alias("first")).where("low < high")
    rest = scratch.save(labelled.join(mixed.select("key", "first"), "key").select("id", "first", "component", "n").distinct(), "rest")
    if rest.isEmpty():
        return None
    families = connected_components(rest.selectExpr("id AS a", "first AS b"), scratch, "families").withColumnsRenamed({"node": "id", "component": "family"})
    rows = scratch.save(rest.select("id", "component", "n").distinct().join(families, "id"), "family-rows")
    by_component = rows.groupBy("family", "component").agg(F.sum("n").alias("size"))
    largest = by_component.groupBy("family").agg(F.max_by("component", "size").alias("main"), F.sum("size").alias("all_size"), F.max("size").alias("main_size"))
    blocks = largest.select("family", "main", F.ceil(F.col("all_size") / BLOCK_SHINGLES).cast("int").alias("across"),
                            F.ceil((F.col("all_size") - F.col("main_size")) / BLOCK_SHINGLES).cast("int").alias("down"))
    dealt = rows.join(blocks, "family").join(sets, "id")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["family", "id", "component", "shingles"]
    asked = dealt.select(*columns, F.lit(False).alias("asks"), own("across").alias("x"), "down").select(*columns, "asks", "x", every("down").alias("y"))
    asking = dealt.where("component <> main").select(*columns, F.lit(True).alias("asks"), own("down").alias("y"), "across").select(*columns, "asks", every("across").alias("x"), "y")
    return asked.unionByName(asking).groupBy("family", "x", "y").applyInArrow(_links_in_block, "a long, b long")


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """Group near-duplicate documents.

    `docs` has a unique doc_id and a text; other columns are ignored. Returns doc_id, n_shingles (size
    of the text's shingle set), component_id (the smallest doc_id reachable over links) and kept (true
    for that smallest document). Texts are compared after lower-casing A to Z; one with fewer than
    five words has its whole sequence as its one shingle. A null, empty or blank text has no shingle
    and is linked with nothing. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, n_shingles long, digest long, digest2 long, left_keys array<long>, right_keys array<long>"
    signatures = scratch.save(docs.mapInArrow(_signatures, schema), "signatures")
    same = ["digest", "digest2", "n_shingles"]
    classes = scratch.save(signatures.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id")), "classes")

    firsts = signatures.join(classes.select("id"), F.col("doc_id") == F.col("id"), "left_semi").withColumnRenamed("doc_id", "id")
    keys = _table_keys(firsts)
    met = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1").select("key")
    met = scratch.save(met, "met")
    members = scratch.save(keys.join(broadcast_keys(met), "key"), "members")
    involved = scratch.save(members.select("id").distinct(), "involved")
    sets = docs.join(broadcast_keys(involved), F.col("doc_id") == F.col("id"), "left_semi")
    sets = scratch.save(sets.mapInArrow(_set_rows, "id long, shingles array<long>"), "sets")

    # A pair can share no more shingles than those that either has in common with any other text.
    lone = sets.select("id", F.explode("shingles").alias("s")).groupBy("s").agg(F.count("*").alias("texts"), F.min("id").alias("id")).where("texts = 1")
    lone = lone.groupBy("id").agg(F.count("*").alias("lone"))
    sizes = sets.select("id", F.size("shingles").cast("long").alias("n")).join(lone, "id", "left").select("id", "n", (F.col("n") - F.coalesce("lone", F.lit(0))).alias("common"))
    members = scratch.save(members.join(sizes, "id"), "sized")
    smallest = members.groupBy("key").agg(F.min("n").alias("least_n"))
    members = members.join(smallest, "key").where(f"{SHARED_TIMES} * common >= {SIZES_TIMES} * (n + least_n)").drop("least_n")
    members = scratch.save(members, "bounded")

    hubs = members.groupBy("key").agg(F.min(F.struct((F.lit(1) - F.col("common") / F.col("n")).alias("edited"), "id", "n", "common")).alias("hub"))
    pairs = members.join(hubs, "key").where(f"id <> hub.id AND {SHARED_TIMES} * least(common, hub.common) >= {SIZES_TIMES} * (n + hub.n)")
    pairs = scratch.save(pairs.selectExpr("least(id, hub.id) AS a", "greatest(id, hub.id) AS b").distinct(), "pairs")
    shared = F.size(F.array_intersect("x", "y"))
    links = pairs.join(sets.selectExpr("id AS a", "shingles AS x"), "a").join(sets.selectExpr("id AS b", "shingles AS y"), "b")
    links = scratch.save(links.where(SHARED_TIMES * shared >= SIZES_TIMES * (F.size("x") + F.size("y"))).select("a", "b"), "links")
    components = connected_components(links, scratch, "components")
    more = _compare_rest(members, components, sets, scratch)
    if more is not None:
        more = scratch.save(more, "rest-links")
        if not more.isEmpty():
            components = connected_components(components.selectExpr("node AS a", "component AS b").union(more), scratch, "all-components")

    classes = classes.join(components.withColumnRenamed("node", "id"), "id", "left").select(*same, F.coalesce("component", "id").alias("component"))
    classes = scratch.save(classes, "labelled-classes")
    scratch.drop("members", "sized", "bounded", "sets", "pairs", "links", "met", "involved", "labelled", "rest", "family-rows", "rest-links")
    out = signatures.select("doc_id", *same).join(classes, same, "left").withColumn("component_id", F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
