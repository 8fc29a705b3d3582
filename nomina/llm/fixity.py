"""Fixity audit of replicated WARC files by Merkle trees.

The records of a file are the leaves of a tree, in order of their offsets. A node hashes the hashes
of the records, or of the lower nodes, in one range of offsets; ranges grow sixteenfold from level to
level up to one root for each file. Two replicas are compared from the roots down, and only the
branches that differ are followed. Nothing but hashes is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nomina.llm.storage import Scratch

RANGE_BYTES = 1 << 18
FANOUT = 16


def _tree(records: DataFrame, levels: int, scratch: Scratch, name: str) -> list[DataFrame]:
    """Tables of the nodes of each level, leaves first: file, at (offset or range number), hash."""
    ordered = lambda: F.sha2(F.concat_ws(",", F.transform(F.array_sort(F.collect_list(F.struct("part", "hash"))), lambda x: F.concat(x["part"].cast("string"), F.lit(":"), x["hash"]))), 256).alias("hash")
    hashed = records.select("file", F.col("offset").alias("at"), F.length("payload").alias("part"), F.sha2("payload", 256).alias("hash"))
    nodes = [scratch.save(hashed.groupBy("file", "at").agg(ordered()), f"{name}-0")]
    for level in range(1, levels + 1):
        below = nodes[-1].select("file", F.floor(F.col("at") / (RANGE_BYTES if level == 1 else FANOUT)).alias("up"), F.col("at").alias("part"), "hash")
        nodes.append(scratch.save(below.groupBy("file", F.col("up").alias("at")).agg(ordered()), f"{name}-{level}"))
    return nodes


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Locate the records in which two replicas differ.

    Both tables have file, offset (of the record in its file) and payload (its bytes); other columns
    are ignored. Returns file, offset and finding: `damaged` (other bytes), `missing` (not in the
    replica) or `extra` (only there). Rows without a file or an offset belong to no place and are left
    out; a null payload counts as no bytes. Records repeated at one offset are compared as a group. Two
    equal or two empty replicas give an empty result.
    """
    scratch = Scratch(original.sparkSession, "fixity")
    sides = [side.where("file IS NOT NULL AND offset IS NOT NULL").select(F.col("file").cast("string"), F.col("offset").cast("long"), F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload")) for side in (original, replica)]
    last = max(side.agg(F.max("offset")).first()[0] or 0 for side in sides)
    levels, reach = 1, RANGE_BYTES
    while reach <= last:
        levels, reach = levels + 1, reach * FANOUT
    ours, theirs = (_tree(side, levels, scratch, name) for side, name in zip(sides, ("original", "replica")))
    differing = None
    for level in range(levels, -1, -1):
        pair = [side[level].select("file", "at", F.col("hash").alias(name)) for side, name in ((ours, "ours"), (theirs, "theirs"))]
        if differing is not None:
            up = F.floor(F.col("at") / (RANGE_BYTES if level == 0 else FANOUT))
            pair = [side.withColumn("up", up).join(differing, ["file", "up"], "left_semi").drop("up") for side in pair]
        compared = pair[0].join(pair[1], ["file", "at"], "full").where("NOT ours <=> theirs")
        differing = scratch.save(compared.select("file", F.col("at").alias("up"), "ours", "theirs"), f"differing-{level}")
    finding = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("damaged")
    return differing.select("file", F.col("up").alias("offset"), finding.alias("finding"))
