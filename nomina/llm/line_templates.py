"""Removal of lines that recur across documents, found as templates, in DataFrame functions only.

Lines are parsed as a log parser does it. A tree of fixed depth sorts them by their number of tokens
and then by their first tokens, in which anything with a digit counts as variable. In each leaf the
positions at which most different lines agree make a template and the others are variable fields. A
template that several documents hold is boilerplate: its lines are dropped everywhere but in the
first document. So is a line of three tokens or more that several documents repeat as it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nomina.llm.storage import Scratch, broadcast_keys

LEADING_TOKENS = 3
LEAST_TOKENS = 4  # shorter lines say too little to share a template
LEAST_DOCS = 3
AGREEMENT = 0.7  # share of a leaf's different lines that make a position constant
CONSTANT = 0.6  # share of constant positions that a template needs
FIELD = "<*>"
_SPACE = " \t\n\x0b\f\r"


def _rows(docs: DataFrame) -> DataFrame:
    """doc_id, pos and text of every line that may be boilerplate.

    Lines of one or two tokens, indented lines, replies after a dash, and lines that end like a block or
    statement of a program recur in sound texts as well: `else:`, `}`, "Yes, please." They always stay.
    """
    rows = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    return rows.where(F.col("line").rlike("^(?![-\u2013\u2014])[^\\x20\\x09-\\x0D]+([\\x20\\x09-\\x0D]+[^\\x20\\x09-\\x0D]+){2}") & ~F.col("line").rlike("[{};:][\\x20\\x09-\\x0D]*$"))


def _tokens() -> Column:
    variable = "[^\\x20\\x09-\\x0D0-9]*+[0-9][^\\x20\\x09-\\x0D]*+"
    masked = F.when(F.col("line").rlike("[0-9]"), F.regexp_replace("line", variable, FIELD)).otherwise(F.col("line"))
    return F.split(F.btrim(masked, F.lit(_SPACE)), "[\\x20\\x09-\\x0D]+")


def _leaf() -> Column:
    """The leaf of the tree that holds a line; null for lines that are too short for a template."""
    return F.when(F.size("tokens") >= LEAST_TOKENS, F.xxhash64(F.size("tokens"), F.slice("tokens", 1, LEADING_TOKENS)))


def _recurring(rows: DataFrame, key: str) -> DataFrame:
    """Keys that enough documents hold, with the first of them. Copies within a document count once."""
    return rows.select(key, "doc_id").distinct().groupBy(key).agg(F.count("*").alias("docs"), F.min("doc_id").alias("first")).where(F.col("docs") >= LEAST_DOCS)


def _templates(lines: DataFrame) -> DataFrame:
    """The template of each leaf that has one; every different line of a leaf has one vote for each position."""
    votes = lines.select("leaf", "tokens").distinct().select("leaf", F.posexplode("tokens").alias("at", "token")).groupBy("leaf", "at", "token").agg(F.count("*").alias("votes"))
    fields = votes.groupBy("leaf", "at").agg(F.max_by("token", F.struct("votes", "token")).alias("token"), (F.max("votes") >= AGREEMENT * F.sum("votes")).alias("agreed"))
    fields = fields.select("leaf", F.struct("at", F.when(F.col("agreed"), F.col("token")).otherwise(FIELD).alias("token")).alias("field"))
    whole = fields.groupBy("leaf").agg(F.transform(F.array_sort(F.collect_list("field")), lambda f: f["token"]).alias("template"))
    return whole.where(_says_enough("template"))


def _says_enough(tokens: str) -> Column:
    return F.size(F.filter(tokens, lambda t: t != FIELD)) >= CONSTANT * F.size(tokens)


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """Drop lines that at least three documents share, as they stand or by their template, but for the first such document.

    `docs` has a unique doc_id and a text; other columns are ignored. Returns doc_id, text, n_lines and
    n_dropped. A null text stays null and has no line. A line that recurs only within its own document
    stays, and so do lines of one or two tokens and lines that look like code. An empty table gives an
    empty result.
    """
    scratch = Scratch(docs.sparkSession, "line-templates")
    docs = docs.select("doc_id", F.col("text").cast("string"))
    rows = _rows(docs)
    parsed = scratch.save(rows.withColumn("tokens", _tokens()).select("doc_id", "pos", F.xxhash64(F.btrim("line", F.lit(_SPACE))).alias("line"), _leaf().alias("leaf")), "parsed")
    leaves = scratch.save(_recurring(parsed.where("leaf IS NOT NULL"), "leaf").select("leaf"), "leaves")
    lines = scratch.save(rows.select("doc_id", "pos", _tokens().alias("tokens")).withColumn("leaf", _leaf()).join(broadcast_keys(leaves), "leaf"), "lines")
    templates = scratch.save(_templates(lines), "templates")
    fits = F.forall(F.arrays_zip("tokens", "template"), lambda t: (t["template"] == FIELD) | (t["template"] == t["tokens"]))
    own = F.when(F.coalesce(fits, F.lit(False)), F.col("template")).otherwise(F.col("tokens"))
    marked = lines.join(templates, "leaf", "left").select("doc_id", "pos", "leaf", own.alias("tokens")).where(_says_enough("tokens"))
    marked = scratch.save(marked.select("doc_id", "pos", F.xxhash64("leaf", "tokens").alias("template")), "marked")
    recurring = scratch.save(_recurring(marked, "template").select("template", "first"), "recurring")
    repeated = scratch.save(_recurring(parsed, "line").select("line", "first"), "repeated")
    copies = [marked.join(broadcast_keys(recurring), "template"), parsed.join(broadcast_keys(repeated), "line")]
    dropped = copies[0].select("doc_id", "pos", "first").union(copies[1].select("doc_id", "pos", "first")).where("doc_id <> first")
    dropped = dropped.groupBy("doc_id").agg(F.array_sort(F.collect_set("pos")).alias("dropped"))
    # Merged at every size, as the table of dropped lines grows with the corpus.
    rows = docs.join(scratch.save(dropped, "dropped").hint("merge"), "doc_id", "left").withColumn("lines", F.split("text", "\n"))
    # The lines between two dropped ones stay; -1 and the number of lines stand for the ends.
    ends = F.expr("concat(array(-1), dropped, array(size(lines)))")
    kept = F.expr("flatten(transform(sequence(1, size(ends) - 1), k -> slice(lines, ends[k - 1] + 2, ends[k] - ends[k - 1] - 1)))")
    scratch.drop("lines", "marked")
    return rows.withColumn("ends", ends).select(
        "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.when(F.col("text").isNotNull(), F.size("lines")), F.lit(0)).alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"))
