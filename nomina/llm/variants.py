"""Spelling variants of frequent words by permuterm rotations, in DataFrame functions.

Each word gets an end mark and is turned in every way: "cart" gives cart$, art$c, rt$ca, t$car and $cart.
Brought to the end, any one character is easy to leave out: words that differ in one character share all
but the last one of such a rotation, and a word that lacks the character has just that for a whole
rotation. After sorting, neighbours therefore stand in one short run, which holds at most one word for
each letter of the alphabet and one shorter word.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nomina.llm.storage import Scratch

RUN = "[A-Za-z\\u00C0-\\u00FF]"
LEAST_LENGTH = 6
LEAST_COUNT = 5
# A word is a variant of a near word that occurs at least so many times as often.
RATIO = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def long_words(docs: DataFrame) -> DataFrame:
    """Every run of letters of at least LEAST_LENGTH characters in the texts, with doc_id; A to Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"{RUN}{{{LEAST_LENGTH},}}"), 0)
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", _UPPER, _LOWER))


def frequent_words(words: DataFrame) -> DataFrame:
    """Distinct words that are long and frequent enough, with their count n."""
    return words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _rotations(counted: DataFrame) -> DataFrame:
    """A row for each rotation of a word, whole (`shorter`) and without its last character.

    `single` marks one position of each run of equal characters, as leaving out any of them gives the same word.
    """
    at = counted.withColumn("at", F.explode(F.sequence(F.lit(0), F.length("word"))))
    begin, rest = F.expr("substring(word, 1, at)"), F.expr("substring(word, at + 1)")
    whole = at.select(F.concat(rest, F.lit("$"), begin).alias("shared"), "word", "n", F.lit(True).alias("shorter"), F.lit(False).alias("single"))
    cut = at.where("at > 0").select(
        F.concat(rest, F.lit("$"), F.expr("substring(word, 1, at - 1)")).alias("shared"), "word", "n", F.lit(False).alias("shorter"),
        (F.expr("substring(word, at, 1) <> substring(word, at + 1, 1)")).alias("single"))
    return whole.union(cut)


def near_words(counted: DataFrame) -> DataFrame:
    """For each word that has any: how many words are one character away, and the most frequent of them.

    `counted` has word and n. One character is inserted, deleted or replaced. Returns word, n_near and
    best, a struct of the negative count and the word; of equally frequent words the first in code-point
    order is the best. No pairs are formed: each run of the sorted rotations is read once.
    """
    run = Window.partitionBy("shared").orderBy("shorter", F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own = F.struct((-F.col("n")).alias("rank"), F.col("word").alias("word"))
    first, second = F.nth_value(own, 1).over(run), F.nth_value(own, 2).over(run)
    runs = _rotations(counted).select(
        "word", "shorter", "single", F.count_if(~F.col("shorter")).over(run).alias("longer"), F.count_if("single").over(run).alias("singles"),
        F.min(F.when(F.col("single"), own)).over(run).alias("best_single"), F.max(F.when(F.col("shorter"), own)).over(run).alias("short"),
        F.when(first["word"] == F.col("word"), second).otherwise(first).alias("other"))
    replaced = F.col("longer") - 1
    also_short = F.col("single") & F.col("short").isNotNull()
    found = runs.select(
        "word",
        F.when(F.col("shorter"), F.col("singles")).otherwise(replaced + also_short.cast("int")).alias("n_near"),
        F.when(F.col("shorter"), F.col("best_single")).otherwise(
            F.least(F.when(replaced > 0, F.col("other")), F.when(also_short, F.col("short")))).alias("best"))
    return found.where("n_near > 0").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def group_variants(words: DataFrame) -> DataFrame:
    """Count the words of a table and trace each to the spelling that it varies.

    `words` has a row with a `word` for each occurrence; null and short words are left out. Returns word,
    form (its most frequent near word, if that occurs RATIO times as often), root (where the forms lead
    in the end; the word itself if it has none), n, n_near and form_n. No words give an empty result.
    """
    scratch = Scratch(words.sparkSession, "variants")
    counted = scratch.save(frequent_words(words), "words")
    near = counted.join(near_words(counted), "word", "left")
    varies = -F.col("best.rank") >= RATIO * F.col("n")
    forms = scratch.save(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(varies, F.col("best.word")).alias("form"),
                                     F.when(varies, -F.col("best.rank")).alias("form_n")), "forms")
    steps = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Counts grow by RATIO with each step to a form, so that bounds the steps; each turn doubles those taken.
    most = counted.agg(F.max("n")).first()[0] or 1
    for turn in range(math.ceil(math.log2(max(1.0, math.log(most, RATIO))))):
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = scratch.save(steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"roots-{turn}")
    return forms.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
