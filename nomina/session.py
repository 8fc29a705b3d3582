"""Session helpers: building a session, locating shared storage, checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_CONF = "spark.nomina.warehouse"
# A dimension is broadcast only when it is proven to hold at most this many rows.
DIMENSION_BROADCAST_ROWS = 100_000


def build_session(master: str = "local[*]", app_name: str = "nomina", shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the settings the library assumes: UTC, AQE on, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:  # else the cluster's own value holds
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def has_warehouse(spark: SparkSession) -> bool:
    """Whether the session names a shared folder for tables."""
    return bool(spark.conf.get(WAREHOUSE_CONF, None) or checkpoint_dir(spark))


def warehouse_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write.

    ``spark.nomina.warehouse`` when set, else a ``nomina`` folder under the
    cluster's checkpoint directory. There is no machine-local fallback.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if not ckpt:
        raise RuntimeError(f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a shared folder")
    return ckpt.rstrip("/") + "/nomina"


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when `df` has at most `limit` rows; reads no more than limit + 1 rows."""
    return df.limit(limit + 1).count() <= limit


_BOUNDED_COUNTS: dict[tuple, int] = {}


def bounded_count(df: DataFrame, limit: int) -> int:
    """min(rows, limit + 1), read once per set of stored input files."""
    files = tuple(sorted(df.inputFiles()))
    key = (files, limit)
    if files and key in _BOUNDED_COUNTS:
        return _BOUNDED_COUNTS[key]
    n = df.limit(limit + 1).count()
    if files:
        _BOUNDED_COUNTS[key] = n
    return n


def broadcast_if_small(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast for a stored table proven to hold at most `max_rows` rows.

    The row count is taken once per set of input files. Larger tables are
    returned unhinted and the planner chooses the join.
    """
    return F.broadcast(df) if bounded_count(df, max_rows) <= max_rows else df


def parts_of(df: DataFrame, rows_each: int = 1_500_000) -> int:
    """Into how many parts to deal the rows of a stored table: a part for each core, or more so that no part is much over `rows_each`."""
    return max(-(-df.count() // rows_each), df.sparkSession.sparkContext.defaultParallelism)


def dealt_by(df: DataFrame, *columns: str, rows_each: int = 1_500_000) -> DataFrame:
    """Deal the rows of a stored table out by some columns, in parts whose size doesn't grow with the table.

    For groupings that hardly make rows fewer: collapsing them where they are read would only fill the memory of
    these tasks. A session with too few shuffle partitions for parts of about `rows_each` rows gets more of them here.
    """
    parts = -(-df.count() // rows_each)
    enough = parts <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(*columns) if enough else df.repartition(parts, *columns)
