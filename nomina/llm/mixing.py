"""Mixing of sources to target weights, in DataFrame functions only.

Sources form a tree of domains, languages and sources. A token budget runs down that tree by the
weights of siblings. What a node can't supply goes to its siblings first, and to those of its parent
only when the whole branch is short. Each source then gives the documents that come first in a seeded
order, and as many whole rounds through all of its documents as its budget asks for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nomina.llm.storage import Scratch

LEVELS = ["domain", "lang", "source"]
# Each source's documents are dealt into so many parts by the seeded order; only the part in which
# the budget runs out is put in order.
PARTS = 4096


def _weight(level: str, weights: dict[str, float]):
    if not weights:
        return F.lit(1.0)
    return F.coalesce(F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])[F.col(level)], F.lit(1.0))


def allot_tokens(supply: DataFrame, budget: float, weights: dict[str, dict[str, float]], most_epochs: int = 1) -> DataFrame:
    """Share a budget of tokens among sources.

    `supply` has domain, lang, source and tokens. `weights` maps a level to the weights of its nodes
    among their siblings; a node that it doesn't name weighs 1, one with weight 0 gets nothing. No
    source gives more than `most_epochs` times its tokens. Returns the supply with `allotted`.
    """
    path = lambda depth: F.to_json(F.struct(F.lit(0).alias("root"), *LEVELS[:depth]))
    usable = reduce(Column.__and__, [_weight(level, weights.get(level, {})) > 0 for level in LEVELS])  # on the whole path to the source
    able = supply.withColumn("able", F.when(usable, F.col("tokens").cast("double") * most_epochs).otherwise(0.0))
    parents = able.agg(path(0).alias("node"), F.least(F.lit(float(budget)), F.coalesce(F.sum("able"), F.lit(0.0))).alias("given"))
    for depth, level in enumerate(LEVELS):
        nodes = able.groupBy(path(depth).alias("parent"), path(depth + 1).alias("node"), level).agg(F.sum("able").alias("able")).withColumn("weight", _weight(level, weights.get(level, {})))
        nodes = nodes.withColumn("able", F.when(F.col("weight") > 0, F.col("able")).otherwise(0.0))
        nodes = nodes.join(parents.withColumnRenamed("node", "parent"), "parent")
        # Nodes that are short come first in this order; the others share what is left by weight.
        siblings = Window.partitionBy("parent")
        order = siblings.orderBy(F.col("able") / F.greatest("weight", F.lit(1e-12)), "node")
        before = F.coalesce(F.sum("able").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        heavier = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        nodes = nodes.withColumn("each", (F.col("given") - before) / F.greatest(heavier, F.lit(1e-12)))
        enough = F.max(F.when(F.col("able") > F.col("each") * F.col("weight"), F.col("each"))).over(siblings)
        parents = nodes.select("node", F.greatest(F.lit(0.0), F.least("able", F.coalesce(enough * F.col("weight"), F.col("able")))).alias("given"))
    return supply.withColumn("node", path(len(LEVELS))).join(parents.withColumnRenamed("given", "allotted"), "node").drop("node")


def mix_sources(docs: DataFrame, weights: dict[str, dict[str, float]], budget_share: float = 1.0, most_epochs: int = 1, seed: int = 0) -> DataFrame:
    """Choose documents so that sources meet their weights.

    `docs` has doc_id, text, domain, lang and source; other columns are ignored. The budget is
    `budget_share` times all words of the corpus. Returns doc_id, domain, lang, source, n_tokens
    (words) and epoch, with a row for each time that a document is used. Null domains, languages and
    sources are nodes of their own. A null or empty text has no token: it fits any budget above 0.
    Repeated rows are dealt with one by one; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    words = F.size(F.split(F.trim(F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), "[\\x09-\\x0D]", " ")), " +"))
    blank = ~F.coalesce(F.col("text").cast("string"), F.lit("")).rlike("[^\\x20\\x09-\\x0D]")
    rows = scratch.save(docs.select("doc_id", *[F.col(c).cast("string") for c in LEVELS], F.when(blank, 0).otherwise(words).cast("long").alias("n_tokens")), "lengths")
    supply = scratch.save(rows.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens")), "supply")
    budget = budget_share * (supply.agg(F.sum("tokens")).first()[0] or 0)
    plan = allot_tokens(supply, budget, weights, most_epochs)
    rounds = F.floor(F.coalesce(F.try_divide(F.col("allotted") + 1e-6, F.col("tokens")), F.lit(1.0))).cast("int")
    plan = plan.withColumn("rounds", rounds).withColumn("rest", F.greatest(F.lit(0.0), F.col("allotted") - F.col("rounds") * F.col("tokens")) + 1e-6)
    plan = scratch.save(plan.select(F.to_json(F.struct(*LEVELS)).alias("leaf"), "rounds", "rest"), "plan")

    dealt = rows.withColumn("leaf", F.to_json(F.struct(*LEVELS))).join(plan, "leaf")
    dealt = dealt.withColumn("place", F.xxhash64("doc_id", F.lit(seed), "rounds")).withColumn("part", F.pmod("place", F.lit(PARTS)))
    columns = ["doc_id", *LEVELS, "n_tokens"]
    whole = dealt.where("rounds > 0").select(*columns, F.explode(F.sequence(F.lit(0), F.col("rounds") - 1)).alias("epoch"))
    parts = dealt.groupBy("leaf", "part").agg(F.sum("n_tokens").alias("size"))
    parts = parts.withColumn("before", F.sum("size").over(Window.partitionBy("leaf").orderBy("part")) - F.col("size"))
    open_parts = dealt.join(parts, ["leaf", "part"]).where("before < rest")
    full = open_parts.where("before + size <= rest")
    order = Window.partitionBy("leaf", "part").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = open_parts.where("before + size > rest").withColumn("until", F.col("before") + F.sum("n_tokens").over(order)).where("until <= rest")
    partial = full.select(*columns, F.col("rounds").alias("epoch")).union(last.select(*columns, F.col("rounds").alias("epoch")))
    return whole.union(partial.where(F.col("epoch") < most_epochs))
