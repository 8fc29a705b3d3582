"""Quality rules with a robust multivariate outlier test, in DataFrame functions only.

Every text gets a few counts. Plain rules reject texts that are too short or repeat themselves. The
counts of the others, as ratios, are compared with texts of the same language and
source: a minimum covariance determinant estimate gives each group a centre and a covariance that
outliers can't pull, and a text is rejected when its Mahalanobis distance from there is too large.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nomina.llm.storage import Scratch

SPACE = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]+"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
CORE_SHARE = 0.75  # share of a group's texts that its estimate rests on
STEPS = 4  # concentration steps
# The covariance of the nearest 75 % of a normal vector of four, times this, is that of all of it.
CORE_SCALE = 1.49
LEAST_GROUP = 50  # groups with fewer texts are pooled by language, and languages with fewer altogether
# One normal vector of four in a million is farther away: exp(-d / 2) * (1 + d / 2) = 1e-6.
MOST_DISTANCE = 33.38
# Features and the spread that each has at least, so that a group whose texts are all alike rejects
# no ripple; a sound text may hold a few symbols and repeat a line or a passage of its own. 5.8 such
# spreads are too many in any feature: two fifths of the words repeated, or a repeated line every 12 words.
FEATURES = {"word_length": 0.1, "symbols": 0.3, "line_repeats": 0.015, "word_repeats": 0.07}


def _repeated_words(words: str) -> Column:
    """Words inside 3-word windows that occur twice or more, the first occurrence included.

    Windows of a text are sorted with their positions, so that equal ones are neighbours; the
    positions of repeated windows, sorted again, give the number of words that they cover.
    """
    windows = f"transform(sequence(0, size({words}) - 3), i -> struct({words}[i] AS a, {words}[i + 1] AS b, {words}[i + 2] AS c, i AS at))"
    hashed = f"transform({windows}, w -> xxhash64(w.a, w.b, w.c))"
    sort = f"array_sort(transform({windows}, w -> struct(xxhash64(w.a, w.b, w.c) AS h, w.a AS a, w.b AS b, w.c AS c, w.at AS at)))"
    same = "s[k].h = s[{0}].h AND s[k].a = s[{0}].a AND s[k].b = s[{0}].b AND s[k].c = s[{0}].c"
    hits = f"filter(sequence(0, size(s) - 1), k -> (k > 0 AND {same.format('k - 1')}) OR (k < size(s) - 1 AND {same.format('k + 1')}))"
    places = f"element_at(transform(array({sort}), s -> array_sort(transform({hits}, k -> s[k].at))), 1)"
    covered = f"element_at(transform(array({places}), p -> aggregate(sequence(1, size(p)), 0L, (n, k) -> n + if(k = size(p), 3, least(3, p[k] - p[k - 1])))), 1)"
    return F.expr(f"CASE WHEN size({words}) < 4 THEN 0L WHEN size(array_distinct({hashed})) = size({words}) - 2 THEN 0L ELSE {covered} END")


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of each text; a null text counts as empty.

    n_words; word_chars (code points in words); n_symbols (characters of #*$%&|<>); n_dup_lines
    (lines with a word that equal an earlier line); n_repeat_words (words in 3-word windows found
    twice or more).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.col("lang").cast("string"), F.col("source").cast("string"), text.alias("text"))
    rows = rows.select(
        "doc_id", "lang", "source",
        F.filter(F.split("text", SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")).alias("lines"),
        F.length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"))
    return rows.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words("words").alias("n_repeat_words"))


def _with_features(counts: DataFrame) -> DataFrame:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return counts.withColumns({"word_length": 2 * F.log(F.col("word_chars") / words + 1), "symbols": F.log(F.col("n_symbols") / words + 0.02),
                               "line_repeats": F.col("n_dup_lines") / words, "word_repeats": F.col("n_repeat_words") / words})


def _estimate(core: DataFrame) -> DataFrame:
    """Centre and covariance of the features for each group, the covariance as its Cholesky factor."""
    sums = [F.avg(f).alias(f"m_{f}") for f in FEATURES]
    sums += [(CORE_SCALE * F.covar_pop(a, b)).alias(f"c_{i}_{j}") for i, a in enumerate(FEATURES) for j, b in enumerate(list(FEATURES)[: i + 1])]
    out, least = core.groupBy("group").agg(*sums), list(FEATURES.values())
    for j in range(len(FEATURES)):  # the factor column by column, each from those before it
        for i in range(j, len(FEATURES)):
            rest = reduce(lambda s, k: s - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}"), range(j), F.col(f"c_{i}_{j}"))
            out = out.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + least[j] ** 2) if i == j else rest / F.col(f"l_{j}_{j}"))
    return out.drop(*[c for c in out.columns if c.startswith("c_")])


def _with_distance(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance of each row from its group's estimate, by forward substitution."""
    joined = rows.join(estimate, "group")
    for i, feature in enumerate(FEATURES):
        rest = reduce(lambda s, k: s - F.col(f"l_{i}_{k}") * F.col(f"z_{k}"), range(i), F.col(feature) - F.col(f"m_{feature}"))
        joined = joined.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    squares = reduce(lambda a, b: a + b, [F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(FEATURES))])
    return joined.select(*rows.columns, squares.alias("distance"))


def _pooled(rows: DataFrame, wider: Column) -> DataFrame:
    """Give the rows of groups that are too small the group `wider`."""
    large = rows.groupBy("group").agg(F.count("*").alias("texts")).where(F.col("texts") >= LEAST_GROUP)
    return rows.join(large, "group", "left").withColumn("group", F.when(F.col("texts").isNull(), wider).otherwise(F.col("group"))).drop("texts")


def _distances(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Robust distance of each row within its group.

    The first core of a group holds the texts nearest to its medians. Each concentration step
    estimates from the core and takes the nearest texts anew, which can only lower the determinant
    of the core's covariance.
    """
    unit = {f"l_{i}_{j}": F.lit(least if i == j else 0.0) for i, least in enumerate(FEATURES.values()) for j in range(i + 1)}
    estimate = rows.groupBy("group").agg(*[F.percentile_approx(f, 0.5).alias(f"m_{f}") for f in FEATURES]).withColumns(unit)
    for step in range(STEPS):
        near = scratch.save(_with_distance(rows, estimate), f"near-{step}")
        limit = near.groupBy("group").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"))
        estimate = scratch.save(_estimate(near.join(limit, "group").where("distance <= limit")), f"estimate-{step}")
        scratch.drop(f"near-{step}")
    return _with_distance(rows, estimate)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts, rule verdict and outlier verdict of every text.

    `docs` has a unique doc_id, text, lang and source; other columns are ignored. Returns doc_id, the
    counts of `text_counts`, base_failed (fewer than 50 words, or more than half of them repeated),
    distance (squared robust distance, null where base_failed) and kept. Null languages and sources
    are groups of their own. Sources with fewer than 50 texts that pass the rules are pooled by
    language, and languages with fewer altogether. Equal texts of a group are judged alike, and an
    empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "quality-verdicts")
    failed = f"n_words < {LEAST_WORDS} OR 100 * n_repeat_words > {MOST_REPEATED_PERCENT} * n_words"
    counts = scratch.save(text_counts(docs).withColumn("base_failed", F.expr(failed)), "counts")
    rows = _with_features(counts.where("NOT base_failed"))
    rows = rows.select("doc_id", F.to_json(F.struct("lang", "source")).alias("group"), F.to_json(F.struct("lang")).alias("wide"), *FEATURES)
    rows = _pooled(_pooled(rows, F.col("wide")), F.lit("all")).drop("wide")
    distances = _distances(scratch.save(rows, "features"), scratch).select("doc_id", "distance")
    return counts.join(distances, "doc_id", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MOST_DISTANCE)).alias("kept"))
