"""Timing crews' result exports: one clean row per runner, bad rows set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.durations import duration_seconds
from cairn.sources.tables import Loaded

# Cumulative time columns of an export, in course order: checkpoints 1..15, then the finish.
CHECKPOINT_COLUMNS = [f"cp{k:02d}" for k in range(1, 16)]
TIME_COLUMNS = CHECKPOINT_COLUMNS + ["finish"]
TEXT_COLUMNS = ["first_name", "last_name", "city", "state", "country"]

# Runner ids are dense ranks over (edition_id, bib). Ranks are computed per bucket of
# bibs within an edition, then shifted by the size of all earlier buckets, so no window
# ever spans a whole table or a whole (possibly huge) edition.
BIB_BUCKET = 4096


def normalize_sex(col: str = "sex"):
    s = F.lower(F.trim(F.col(col)))
    return (
        F.when(s.isin("m", "male"), F.lit("M"))
        .when(s.isin("f", "female"), F.lit("F"))
        .when(s == "x", F.lit("X"))
        .otherwise(F.lit(None).cast("string"))
    )


def dense_ids(df: DataFrame, group_col: str, order_col: str, id_col: str) -> DataFrame:
    """Add ``id_col`` = 1 + number of rows with a smaller (group_col, order_col).

    The pairs must be unique. Rows are ranked inside their bucket and buckets inside their
    group; only the groups' sizes, one row each, are ordered globally.
    """
    bucket = F.floor(F.col(order_col) / BIB_BUCKET)
    with_bucket = df.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy(group_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.unboundedPreceding, -1)
    in_group = F.sum("_n").over(Window.partitionBy(group_col).orderBy("_bucket").rowsBetween(*earlier))
    before_group = F.sum("_all").over(Window.orderBy(group_col).rowsBetween(*earlier))
    groups = counts.groupBy(group_col).agg(F.sum("_n").alias("_all")).select(group_col, F.coalesce(before_group, F.lit(0)).alias("_before"))
    offsets = counts.withColumn("_in_group", F.coalesce(in_group, F.lit(0))).join(groups, group_col).select(
        group_col, "_bucket", (F.col("_before") + F.col("_in_group")).alias("_offset")
    )
    rank = F.row_number().over(Window.partitionBy(group_col, "_bucket").orderBy(order_col))
    return (
        with_bucket.join(offsets, [group_col, "_bucket"])
        .withColumn(id_col, (F.col("_offset") + rank).cast("bigint"))
        .drop("_bucket", "_offset")
    )


def clean_results(results: DataFrame, editions: DataFrame) -> Loaded:
    """Results as one row per (edition_id, bib) with times in seconds, not numbered yet.

    Identical rows count once. Rows with no bib, with an edition unknown to ``editions``,
    or whose (edition_id, bib) appears with differing values are quarantined with a reason.
    """
    # One shuffle on the runner key serves both the de-duplication and the conflict check.
    distinct = results.repartition("edition_id", "bib").dropDuplicates()
    versions = F.count(F.lit(1)).over(Window.partitionBy("edition_id", "bib"))
    known = editions.select("edition_id").distinct().withColumn("_known", F.lit(True))
    flagged = (
        distinct.withColumn("_versions", versions)
        .join(known, "edition_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("bib").isNull(), F.lit("no_bib"))
            .when(F.col("_known").isNull(), F.lit("unknown_edition"))
            .when(F.col("_versions") > 1, F.lit("conflicting_repeat")),
        )
        .drop("_versions", "_known")
    )
    quarantine = flagged.where(F.col("reason").isNotNull())
    kept = flagged.where(F.col("reason").isNull()).drop("reason")
    clean = kept.select(
        "edition_id",
        "bib",
        *[F.trim(c).alias(c) for c in ("first_name", "last_name")],
        normalize_sex().alias("sex"),
        F.col("age").cast("int").alias("age"),
        *[F.trim(c).alias(c) for c in ("city", "state", "country")],
        *[duration_seconds(c).alias(f"{c}_s") for c in TIME_COLUMNS],
    )
    return Loaded(clean, quarantine)


def numbered(clean: DataFrame) -> DataFrame:
    """Clean results with ``runner_id``: 1 and the number of runners with a smaller (edition_id, bib)."""
    return dense_ids(clean, "edition_id", "bib", "runner_id").select("runner_id", *clean.columns)


def load_race_results(results: DataFrame, editions: DataFrame) -> Loaded:
    """Clean and numbered results, and the rows set aside (see :func:`clean_results`)."""
    clean, quarantine = clean_results(results, editions)
    return Loaded(numbered(clean), quarantine)
