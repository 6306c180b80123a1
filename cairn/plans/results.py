"""Jobs over results, splits and race editions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.durations import MISSING_MARKS, any_duration_seconds, duration_seconds, is_unreadable, tidy_text
from cairn.functions.instants import plus_seconds, seconds_between
from cairn.plans import base
from cairn.operators.splits import previous_increment
from cairn.sources import editions as editions_src
from cairn.sources import results as results_src
from cairn.sources import stations as stations_src
from cairn.sources.results import TIME_COLUMNS

# Finish band (seconds) of the goal cohort: 35 to 37 hours.
COHORT_BAND_S = (126000, 133200)
# Finish band (seconds) inspected for runners near a 36-hour goal: 35.5 to 36.5 hours.
INSPECT_BAND_S = (127800, 131400)


def lower_median(col: str) -> F.Column:
    """The value at position ceil(n/2) in ascending order."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col})")


def load_race_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean results table: one row per runner, times in seconds, stable ``runner_id``."""
    return base.runners(spark, data_dir)


def normalize_edition_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each edition's start as an instant, as local wall-clock time and as a UTC offset."""
    return base.editions(spark, data_dir).select(
        "edition_id", "course_id", "year", "start_utc", "start_local", "utc_offset_min"
    )


def load_aid_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean aid stations of courses whose mileage rises along the course."""
    return stations_src.load_aid_stations(base.table(spark, data_dir, "aid_stations")).clean


def clean_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per plausible split (a time that agrees with its neighbours' order)."""
    return base.kept_splits(spark, data_dir).select(
        "edition_id", "bib", "seq", "station_name", "split_s", "finish_s", "is_finish"
    )


def checkpoint_split_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fastest, mean and slowest clean split per course and station, all editions pooled."""
    return base.kept_splits(spark, data_dir).groupBy("course_id", "seq").agg(
        F.first("station_name").alias("station_name"),
        F.count("split_s").alias("runners"),
        F.min("split_s").alias("min_s"),
        F.avg("split_s").alias("avg_s"),
        F.max("split_s").alias("max_s"),
    )


def cohort_chart(spark: SparkSession, data_dir: str, band: tuple[int, int] = COHORT_BAND_S) -> DataFrame:
    """Goal chart per course from runners whose raw finish lies in ``band`` (inclusive)."""
    kept = base.kept_splits(spark, data_dir).where(F.col("finish_s").between(*band))
    goals = kept.groupBy("course_id", "seq").agg(
        F.first("station_name").alias("station_name"),
        F.first("miles").alias("miles"),
        F.avg("split_s").alias("goal_s"),
    )
    chart = previous_increment(goals, ["course_id"], ["miles", "seq"], "miles", "_from_miles", "miles_section")
    chart = previous_increment(chart, ["course_id"], ["miles", "seq"], "goal_s", "goal_from_s", "goal_section_s")
    latest = base.latest_editions(spark, data_dir).select("course_id", F.col("start_utc").alias("_start"))
    return chart.join(latest, "course_id", "left").select(
        "course_id", "seq", "station_name", "miles", "miles_section", "goal_s", "goal_from_s", "goal_section_s",
        F.try_divide(F.col("goal_section_s"), F.col("miles_section")).alias("pace_s_per_mile"),
        plus_seconds(F.col("_start"), F.col("goal_s")).alias("goal_time"),
    )


def cohort_pace_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course, the goal pace chart of past runners who finished in 35 to 37 hours."""
    return cohort_chart(spark, data_dir)


def runner_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = base.kept_splits(spark, data_dir)
    chart = previous_increment(kept, ["edition_id", "bib"], ["miles", "seq"], "miles", "_from_miles", "miles_section")
    chart = previous_increment(chart, ["edition_id", "bib"], ["miles", "seq"], "split_s", "from_s", "section_s")
    starts = base.editions(spark, data_dir).select("edition_id", "start_utc")
    return chart.join(starts, "edition_id", "left").withColumn(
        "pace_s_per_mile", F.try_divide(F.col("section_s").cast("double"), F.col("miles_section"))
    ).withColumn("clock_time", plus_seconds(F.col("start_utc"), F.col("split_s")))


def runner_pace_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every runner's own pace chart from their clean splits."""
    return runner_charts(spark, data_dir).select(
        "edition_id", "bib", "seq", "miles", "miles_section", "split_s", "from_s", "section_s",
        "pace_s_per_mile", "clock_time",
    )


def section_pace_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course section: count, mean, lower median and sample spread of finishers' pace."""
    charts = runner_charts(spark, data_dir)
    finishers = charts.where("is_finish").select("edition_id", "bib").distinct()
    rows = charts.join(finishers, ["edition_id", "bib"], "left_semi").where(F.col("miles_section") > 0)
    return rows.groupBy("course_id", "seq").agg(
        F.count("pace_s_per_mile").alias("runners"),
        F.avg("pace_s_per_mile").alias("mean_pace"),
        lower_median("pace_s_per_mile").alias("median_pace"),
        F.stddev_samp("pace_s_per_mile").alias("sd_pace"),
    )


def fastest_finishers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` fastest finishers of every edition (ties to the smaller bib)."""
    w = Window.partitionBy("edition_id").orderBy("finish_s", "bib")
    return (
        base.runners(spark, data_dir)
        .where(F.col("finish_s").isNotNull())
        .withColumn("place", F.row_number().over(w))
        .where(F.col("place") <= k)
        .select("edition_id", F.col("place").cast("int"), "bib", "first_name", "last_name", "finish_s")
    )


def finishers_in_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runners whose finish lies between 35.5 and 36.5 hours, inclusive."""
    return base.runners(spark, data_dir).where(F.col("finish_s").between(*INSPECT_BAND_S)).select(
        "edition_id", "bib", "finish_s"
    )


def edition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edition: starters, finishers within the cutoff, finish rate and finish times."""
    eds = base.table(spark, data_dir, "race_editions").select("edition_id", "course_id", "year", "cutoff_hours")
    r = base.runners(spark, data_dir).join(eds.select("edition_id", "cutoff_hours"), "edition_id")
    finished = F.col("finish_s").isNotNull() & (F.col("finish_s") <= F.col("cutoff_hours") * 3600)
    fin = F.when(finished, F.col("finish_s"))
    per = r.groupBy("edition_id").agg(
        F.count(F.lit(1)).alias("starters"),
        F.count(fin).alias("finishers"),
        F.min(fin).alias("fastest_s"),
        F.expr(
            "percentile_disc(0.5) WITHIN GROUP (ORDER BY CASE WHEN finish_s IS NOT NULL "
            "AND finish_s <= cutoff_hours * 3600 THEN finish_s END)"
        ).cast("bigint").alias("median_s"),
        F.max(fin).alias("slowest_s"),
        F.count(F.when(F.col("sex") == "F", 1)).alias("women"),
        F.count(F.when(F.col("sex") == "M", 1)).alias("men"),
    )
    return eds.join(per, "edition_id", "left").select(
        "edition_id", "course_id", "year",
        F.coalesce("starters", F.lit(0)).cast("bigint").alias("starters"),
        F.coalesce("finishers", F.lit(0)).cast("bigint").alias("finishers"),
        F.try_divide(F.col("finishers").cast("double"), F.col("starters")).alias("finish_rate"),
        "fastest_s", "median_s", "slowest_s",
        F.coalesce("women", F.lit(0)).cast("bigint").alias("women"),
        F.coalesce("men", F.lit(0)).cast("bigint").alias("men"),
    )


def dnf_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course and station, how many non-finishers had it as their last recorded checkpoint."""
    times = base.station_times(spark, data_dir)
    all_runners = times.select("runner_id", "course_id").distinct()
    course_runners = all_runners.groupBy("course_id").agg(F.count(F.lit(1)).alias("_all"))
    dnf = times.where(F.col("finish_s").isNull())
    last = dnf.groupBy("runner_id", "course_id").agg(
        F.coalesce(F.max(F.when(~F.col("is_finish") & F.col("split_s").isNotNull(), F.col("seq"))), F.lit(0)).alias("seq")
    )
    st = base.stations(spark, data_dir).select("course_id", "seq", "station_name")
    return (
        last.groupBy("course_id", "seq").agg(F.count(F.lit(1)).alias("dropped"))
        .join(st, ["course_id", "seq"], "left")
        .join(course_runners, "course_id")
        .select("course_id", F.col("seq").cast("int"), "station_name", "dropped",
                (F.col("dropped") / F.col("_all")).alias("share"))
    )


def gaps_to_leader_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Window.partitionBy("edition_id", "seq")
    ranked = Window.partitionBy("edition_id", "seq").orderBy("split_s")
    return base.kept_splits(spark, data_dir).select(
        "edition_id", "bib", "seq",
        F.rank().over(ranked).cast("int").alias("place"),
        (F.col("split_s") - F.min("split_s").over(w)).alias("behind_s"),
    )


def gaps_to_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every station of every edition, each runner's place and time behind the leader."""
    return gaps_to_leader_frame(spark, data_dir)


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places gained or lost between consecutive stations where both times are kept."""
    w = Window.partitionBy("edition_id", "bib").orderBy("seq")
    g = gaps_to_leader_frame(spark, data_dir)
    return (
        g.withColumn("from_seq", F.lag("seq").over(w))
        .withColumn("gained", (F.lag("place").over(w) - F.col("place")).cast("int"))
        .where(F.col("from_seq").isNotNull())
        .select("edition_id", "bib", "seq", "from_seq", "gained")
    )


def station_traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runners arriving at each aid station per local clock hour."""
    starts = base.editions(spark, data_dir).where(F.col("start_local").isNotNull()).select("edition_id", "start_local")
    arrivals = base.kept_splits(spark, data_dir).join(starts, "edition_id").withColumn(
        "arrival", F.col("start_local") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("split_s").cast("decimal(18,6)"))
    )
    return arrivals.groupBy(
        "edition_id", "seq", F.date_trunc("hour", F.col("arrival")).cast("timestamp_ntz").alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("arrivals"))


def runner_career_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results of the same person (folded names and sex) summarised across editions."""
    from cairn.functions.text import fold_key

    eds = base.table(spark, data_dir, "race_editions").select("edition_id", "course_id", "year")
    r = base.runners(spark, data_dir).join(eds, "edition_id").select(
        fold_key(F.col("first_name")).alias("first_key"),
        fold_key(F.col("last_name")).alias("last_key"),
        fold_key(F.col("sex")).alias("sex"),
        "course_id", "year", "finish_s",
    )
    return r.groupBy("first_key", "last_key", "sex").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count("finish_s").alias("finishes"),
        F.count_distinct("course_id").alias("courses"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min("finish_s").alias("best_finish_s"),
    )


def upcoming_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Editions starting after the moment the job runs, with days to go."""
    now = F.current_timestamp()
    courses = base.table(spark, data_dir, "courses").select("course_id", F.trim("course_name").alias("course_name"))
    return (
        base.editions(spark, data_dir)
        .where(F.col("start_utc") > now)
        .join(courses, "course_id", "left")
        .select("edition_id", "course_id", "course_name", "start_utc",
                (seconds_between(now, F.col("start_utc")) / 86400.0).alias("days_until"))
    )


def monthly_race_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Editions and courses starting in each calendar month (local time)."""
    e = base.editions(spark, data_dir).where(F.col("start_local").isNotNull())
    month = F.trunc(F.to_date("start_local"), "month")
    return e.groupBy(month.alias("month_start")).agg(
        F.count(F.lit(1)).alias("editions"), F.count_distinct("course_id").alias("courses")
    ).select("month_start", F.add_months("month_start", 1).alias("next_month_start"), "editions", "courses")


def approx_finish_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate finish-time percentiles per course (rank error well under 1% of n)."""
    eds = base.table(spark, data_dir, "race_editions").select("edition_id", "course_id")
    r = base.runners(spark, data_dir).where(F.col("finish_s").isNotNull()).join(eds, "edition_id")
    qs = [0.1, 0.25, 0.5, 0.75, 0.9]
    names = ["p10_s", "p25_s", "p50_s", "p75_s", "p90_s"]
    pct = F.percentile_approx("finish_s", qs, 10000)
    agg = r.groupBy("course_id").agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
    return agg.select("course_id", "n", *[F.col("_p")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def approx_station_arrival_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile clean split per course and station."""
    k = base.kept_splits(spark, data_dir)
    agg = k.groupBy("course_id", "seq").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("split_s", [0.5, 0.9], 10000).alias("_p")
    )
    return agg.select("course_id", "seq", "n", F.col("_p")[0].cast("bigint").alias("p50_s"),
                      F.col("_p")[1].cast("bigint").alias("p90_s"))


def results_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edition: repeated rows, missing bibs, unreadable and backward times, dropped splits."""
    raw = base.table(spark, data_dir, "race_results")
    totals = raw.groupBy("edition_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("bib").isNull(), 1)).alias("no_bib")
    )
    distinct = raw.dropDuplicates()
    distinct_counts = distinct.groupBy("edition_id").agg(F.count(F.lit(1)).alias("_distinct"))
    with_bib = distinct.where(F.col("bib").isNotNull())
    parsed = [duration_seconds(c) for c in TIME_COLUMNS]
    unreadable = sum((F.when(is_unreadable(c), 1).otherwise(0) for c in TIME_COLUMNS), F.lit(0))
    # backward: a parsed time smaller than the nearest earlier parsed time in the row
    arr = F.array(*parsed)
    present = F.filter(arr, lambda t: t.isNotNull())
    backward = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(present) - 1, F.lit(0))),
        F.lit(0),
        lambda acc, i: acc + F.when(present[i] < present[i - 1], 1).otherwise(0),
    )
    backward = F.when(F.size(present) > 1, backward).otherwise(F.lit(0))
    row_stats = with_bib.select(
        "edition_id", "bib", unreadable.alias("_unreadable"), backward.alias("_backward"),
        F.size(present).alias("_present"),
    )
    kept = base.kept_splits(spark, data_dir).groupBy("edition_id", "bib").agg(F.count(F.lit(1)).alias("_kept"))
    per_row = row_stats.join(kept, ["edition_id", "bib"], "left")
    # a conflicting repeat shares its key with other rows; its kept splits count once per key
    key_rows = Window.partitionBy("edition_id", "bib")
    per_row = per_row.withColumn("_kept", F.when(F.count(F.lit(1)).over(key_rows) > 1, 0).otherwise(F.coalesce("_kept", F.lit(0))))
    quality = per_row.groupBy("edition_id").agg(
        F.sum("_unreadable").alias("unreadable"),
        F.sum("_backward").alias("backward"),
        F.sum(F.col("_present") - F.col("_kept")).alias("dropped"),
    )
    return totals.join(distinct_counts, "edition_id").join(quality, "edition_id", "left").select(
        "edition_id", "rows", (F.col("rows") - F.col("_distinct")).alias("repeated"), "no_bib",
        F.coalesce("unreadable", F.lit(0)).cast("bigint").alias("unreadable"),
        F.coalesce("backward", F.lit(0)).cast("bigint").alias("backward"),
        F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped"),
    )


def quarantined_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return results_src.load_race_results(
        base.table(spark, data_dir, "race_results"), base.table(spark, data_dir, "race_editions")
    ).quarantine


def quarantined_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    return editions_src.normalize_edition_starts(base.table(spark, data_dir, "race_editions")).quarantine


def quarantined_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations_src.load_aid_stations(base.table(spark, data_dir, "aid_stations")).quarantine


def typed_time_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every way in which a time was typed, with its length and the number of fields that hold it."""
    rows = base.table(spark, data_dir, "race_results").distinct()
    typed = rows.select(F.explode(F.array(*TIME_COLUMNS)).alias("typed")).where(F.col("typed").isNotNull())
    # Texts are counted as typed first, so that each one is tidied once.
    texts = typed.groupBy("typed").agg(F.count(F.lit(1)).alias("_n")).select(tidy_text(F.col("typed")).alias("time_text"), "_n")
    uses = texts.where(~F.col("time_text").isin(*MISSING_MARKS)).groupBy("time_text").agg(F.sum("_n").alias("uses"))
    return uses.select("time_text", any_duration_seconds(F.col("time_text")).alias("seconds"), "uses")


def cutoff_margins_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the least time before the cutoff with which a past runner still finished in time."""
    limits = base.table(spark, data_dir, "race_editions").select("edition_id", (F.col("cutoff_hours") * 3600).alias("_limit"))
    splits = base.kept_splits(spark, data_dir).where(~F.col("is_finish")).join(limits, "edition_id").select(
        "course_id", "seq", "station_name", (F.col("_limit") - F.col("split_s")).alias("left_s"),
        F.coalesce(F.col("finish_s") <= F.col("_limit"), F.lit(False)).alias("made_it"),
    )
    least = splits.groupBy("course_id", "seq").agg(F.min(F.when(F.col("made_it"), F.col("left_s"))).alias("least_left_s"))
    late = F.when(F.col("least_left_s").isNotNull(), F.count(F.when(F.col("left_s") < F.col("least_left_s"), 1)))
    return splits.join(least, ["course_id", "seq"]).groupBy("course_id", "seq", "least_left_s").agg(
        F.first("station_name").alias("station_name"), F.count(F.lit(1)).alias("runners"), F.count_if("made_it").alias("made_it"),
        late.alias("too_late"),
    ).select("course_id", "seq", "station_name", "runners", "made_it", "least_left_s", "too_late")


def peak_runners_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most runners on each section at the same moment, and since when they were there.

    Arrivals and departures are added up by second first, so a section has at most one row for
    each second of the race, however large the field.
    """
    timed = base.stations(spark, data_dir).where(F.col("seq") > 0)
    order = Window.partitionBy("course_id").orderBy("seq")
    before = timed.select("course_id", "seq", F.lag("seq", 1, 0).over(order).alias("_before"))
    runner = Window.partitionBy("edition_id", "bib").orderBy("seq")
    kept = base.kept_splits(spark, data_dir).select(
        "edition_id", "bib", "course_id", "seq", F.col("split_s").alias("_to"),
        F.lag("seq", 1, 0).over(runner).alias("_before"), F.lag("split_s", 1, 0).over(runner).alias("_from"),
    )
    # A runner without a split at the section's start has an earlier station, or none, before this one.
    there = kept.join(before, ["course_id", "seq", "_before"])
    section = ["edition_id", "seq"]
    steps = F.array(F.struct(F.col("_from").alias("t"), F.lit(1).alias("step")), F.struct(F.col("_to").alias("t"), F.lit(-1).alias("step")))
    seconds = there.select(*section, F.inline(steps)).groupBy(*section, "t").agg(
        F.sum("step").alias("step"), F.count(F.when(F.col("step") > 0, 1)).alias("came")
    )
    on_it = F.sum("step").over(Window.partitionBy(*section).orderBy("t"))
    best = seconds.withColumn("_now", on_it).groupBy(*section).agg(
        F.sum("came").alias("runners"), F.max(F.struct("_now", (-F.col("t")).alias("_since"))).alias("_peak")
    )
    peak = F.col("_peak._now")
    return best.select(*section, "runners", peak.alias("peak"), F.when(peak > 0, -F.col("_peak._since")).alias("peak_from_s"))
