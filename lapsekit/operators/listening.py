"""Per-user listening features from the daily play counters.

Every feature family is one hash aggregation keyed on ``msno`` with
conditional aggregates for the look-back windows ``(cutoff - n, cutoff]``
(never one aggregation and one join per window).  Partial aggregation runs
before the shuffle, so a hot account with a large share of all rows sends
one partial row per map task, not its rows.

Windowed families split the scan in two: the user population and the latest
day need every row up to the cutoff but only ``(msno, date)``; the windowed
sums need all measure columns but only the rows of the longest window.  With
month-partitioned or date-sorted log files the second scan prunes everything
older than the longest window.  The two aggregates are both hash-partitioned
on ``msno`` and joined without another exchange of either side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.dates import date_literal, shift_days
from lapsekit.functions.numeric import plus_one_ratio, safe_ratio
from lapsekit.sources.tables import LOG_DAY_KEY, day_range

#: Play counters by completion share.
PLAY_COUNTERS = ("num_25", "num_50", "num_75", "num_985", "num_100")

#: Window measures: output tag -> (source expression name, result type).
WINDOW_MEASURES = {
    "DAYS": (None, "bigint"),
    "SECS": ("total_secs", "double"),
    "UNQ": ("num_unq", "bigint"),
    "NUM100": ("num_100", "bigint"),
    "PLAYS": ("plays", "bigint"),
}

FOUR_WINDOWS = (30, 60, 90, 180)
TWO_WINDOWS = (30, 90)
FIVE_WINDOWS = (10, 20, 30, 60, 90)


def plays() -> Column:
    """Total plays of a row: the sum of the five completion counters (BIGINT)."""
    total = F.col(PLAY_COUNTERS[0]).cast("bigint")
    for c in PLAY_COUNTERS[1:]:
        total = total + F.col(c).cast("bigint")
    return total


def rows_until(logs: DataFrame, cutoff) -> DataFrame:
    """Log rows with a key dated on or before ``cutoff``."""
    return day_range(logs.filter(F.col("msno").isNotNull()), "date", LOG_DAY_KEY, until=cutoff)


def recency(cutoff, last_day: str = "LOG_DATE_MAX") -> Column:
    """Days from the last active day to the cutoff."""
    return F.datediff(date_literal(cutoff), F.col(last_day))


def log_totals(logs: DataFrame, cutoff) -> DataFrame:
    """Per-user totals up to ``cutoff``: row count, first/last day, sums and means.

    Sums and means of plays, seconds, unique songs and full plays ignore NULL
    values (NULL when a user has none); garbage seconds are used as they are.
    """
    rows = rows_until(logs, cutoff).withColumn("plays", plays())
    aggs = [
        F.count(F.lit(1)).alias("LOG_DAYS_COUNT"),
        F.max("date").alias("LOG_DATE_MAX"),
        F.min("date").alias("LOG_DATE_MIN"),
    ]
    for name, col, typ in (
        ("TOTAL_PLAYS", "plays", "bigint"),
        ("TOTAL_SECS", "total_secs", "double"),
        ("NUM_UNQ", "num_unq", "bigint"),
        ("NUM_100", "num_100", "bigint"),
    ):
        aggs.append(F.sum(col).cast(typ).alias(f"LOG_{name}_SUM"))
        aggs.append(F.avg(col).alias(f"LOG_{name}_MEAN"))
    return rows.groupBy("msno").agg(*aggs)


def enrich_totals(totals: DataFrame, cutoff) -> DataFrame:
    """Per-day rates, completion ratio and recency from :func:`log_totals` output.

    A non-zero numerator over 0 gives 0.0, 0/0 gives NULL; no NaN or infinity.
    """
    return totals.withColumns({
        "LOG_AVG_SECS_PER_DAY": safe_ratio("LOG_TOTAL_SECS_SUM", "LOG_DAYS_COUNT"),
        "LOG_AVG_PLAYS_PER_DAY": safe_ratio("LOG_TOTAL_PLAYS_SUM", "LOG_DAYS_COUNT"),
        "LOG_AVG_UNQ_PER_DAY": safe_ratio("LOG_NUM_UNQ_SUM", "LOG_DAYS_COUNT"),
        "LOG_COMPLETION_RATIO": safe_ratio("LOG_NUM_100_SUM", "LOG_TOTAL_PLAYS_SUM"),
        "LOG_RECENCY_DAYS": recency(cutoff),
    })


def log_windows(logs: DataFrame, cutoff, windows: Sequence[int], measures: Sequence[str]) -> DataFrame:
    """Windowed row counts and sums per user over ``(cutoff - n, cutoff]`` for each ``n``.

    One row per user with a row on or before ``cutoff``: ``LOG_DATE_MAX`` and,
    for each measure tag in ``measures`` (``DAYS``, ``SECS``, ``UNQ``,
    ``NUM100``, ``PLAYS``) and window ``n``, ``LOG_<tag>_<n>``: the row count
    for ``DAYS``, otherwise the sum of the measure over the window's rows
    (NULLs ignored, 0 when no row falls in the window).
    """
    visible = rows_until(logs, cutoff)
    population = visible.groupBy("msno").agg(F.max("date").alias("LOG_DATE_MAX"))
    longest = max(windows)
    recent = day_range(visible, "date", LOG_DAY_KEY, after=shift_days(cutoff, -longest)).withColumn("plays", plays())
    aggs, names = [], []
    for tag in measures:
        src, typ = WINDOW_MEASURES[tag]
        for n in windows:
            in_window = F.col("date") > date_literal(shift_days(cutoff, -n))
            if src is None:
                expr = F.count_if(in_window)
            else:
                expr = F.sum(F.when(in_window, F.col(src)))
            name = f"LOG_{tag}_{n}"
            aggs.append(expr.cast(typ).alias(name))
            names.append((name, typ))
    sums = recent.groupBy("msno").agg(*aggs)
    out = population.join(sums, "msno", "left")
    zero = {n: F.coalesce(F.col(n), F.lit(0).cast(t)) for n, t in names}
    return out.withColumns(zero).select("msno", "LOG_DATE_MAX", *[n for n, _ in names])


def log_simple(logs: DataFrame, cutoff, days: int = 30) -> DataFrame:
    """Simple activity features of every user with any log row (also rows only after the cutoff).

    ``LOG_DAYS_30`` rows in ``(cutoff - 30, cutoff]``, ``HAS_LOG_LAST_30`` and
    ``LOG_RECENCY_DAYS`` from the latest day on or before the cutoff (NULL when none).
    """
    c = date_literal(cutoff)
    in_window = (F.col("date") <= c) & (F.col("date") > date_literal(shift_days(cutoff, -days)))
    rows = logs.filter(F.col("msno").isNotNull())
    agg = rows.groupBy("msno").agg(
        F.count_if(in_window).cast("bigint").alias(f"LOG_DAYS_{days}"),
        F.max(F.when(F.col("date") <= c, F.col("date"))).alias("_last"),
    )
    return agg.select(
        "msno",
        f"LOG_DAYS_{days}",
        (F.col(f"LOG_DAYS_{days}") > 0).cast("int").alias(f"HAS_LOG_LAST_{days}"),
        F.datediff(c, F.col("_last")).alias("LOG_RECENCY_DAYS"),
    )


def log_trend(windows2: DataFrame, cutoff) -> DataFrame:
    """30-versus-90-day trend features from :func:`log_windows` over (30, 90)."""
    return windows2.select(
        "msno",
        recency(cutoff).alias("LOG_RECENCY_DAYS"),
        plus_one_ratio("LOG_DAYS_30", "LOG_DAYS_90").alias("LOG_ACTIVITY_RATIO_30_90"),
        plus_one_ratio("LOG_SECS_30", "LOG_SECS_90").alias("LOG_SECS_RATIO_30_90"),
        plus_one_ratio("LOG_UNQ_30", "LOG_UNQ_90").alias("LOG_UNQ_RATIO_30_90"),
        (F.col("LOG_SECS_90") - F.col("LOG_SECS_30")).alias("LOG_SECS_DROP_30_vs_90"),
        (F.col("LOG_DAYS_90") - F.col("LOG_DAYS_30")).alias("LOG_DAYS_DROP_30_vs_90"),
        plus_one_ratio("LOG_NUM100_30", "LOG_PLAYS_30").alias("LOG_COMPLETION_RATIO_30"),
        plus_one_ratio("LOG_NUM100_90", "LOG_PLAYS_90").alias("LOG_COMPLETION_RATIO_90"),
    )


#: Decline ratios: measure tag -> (short, long) window pairs.
DECLINE_RATIOS = {
    "SECS": ((10, 30), (10, 60), (10, 90), (20, 60), (30, 90)),
    "UNQ": ((10, 30), (10, 60), (30, 90)),
    "DAYS": ((10, 30), (10, 60), (30, 90)),
}


def log_decline(windows5: DataFrame, cutoff) -> DataFrame:
    """Short-to-long smoothed ratios and 10-versus-90-day drops from the five-window sums."""
    cols = ["msno", recency(cutoff).alias("LOG_RECENCY_DAYS")]
    for tag, pairs in DECLINE_RATIOS.items():
        for a, b in pairs:
            cols.append(plus_one_ratio(f"LOG_{tag}_{a}", f"LOG_{tag}_{b}").alias(f"LOG_{tag}_RATIO_{a}_{b}"))
    for tag in ("SECS", "UNQ", "DAYS"):
        cols.append((F.col(f"LOG_{tag}_90") - F.col(f"LOG_{tag}_10")).alias(f"LOG_{tag}_DROP_10_90"))
    return windows5.select(*cols)


def log_history_flags(labels: DataFrame, logs: DataFrame, cutoff) -> DataFrame:
    """Per label user: no history up to the cutoff, none in the last 90 days, any in the last 30 days."""
    visible = rows_until(logs, cutoff)
    agg = visible.groupBy("msno").agg(
        F.count_if(F.col("date") > date_literal(shift_days(cutoff, -90))).alias("_n90"),
        F.count_if(F.col("date") > date_literal(shift_days(cutoff, -30))).alias("_n30"),
    )
    j = labels.select("msno").join(agg, "msno", "left")
    return j.select(
        "msno",
        F.col("_n90").isNull().cast("int").alias("NEW_NO_LOG_HISTORY"),
        (F.coalesce(F.col("_n90"), F.lit(0)) == 0).cast("int").alias("NEW_NO_LOG_TREND_HISTORY"),
        (F.coalesce(F.col("_n30"), F.lit(0)) > 0).cast("int").alias("HAS_LOG_LAST_30"),
    )


#: Columns of the incremental listening totals.
RUNNING_TOTAL_COLUMNS = (
    "DATE_COUNT", "DATE_MAX", "DATE_MIN", "TOTAL_SECS_SUM", "NUM_UNQ_SUM", "NUM_100_SUM", "TOTAL_PLAYS_SUM",
)


def running_total_aggregates() -> list[Column]:
    """Aggregates of the running totals; all of them merge by addition or max/min."""
    return [
        F.count(F.lit(1)).cast("bigint").alias("DATE_COUNT"),
        F.max("date").alias("DATE_MAX"),
        F.min("date").alias("DATE_MIN"),
        F.sum("total_secs").cast("double").alias("TOTAL_SECS_SUM"),
        F.sum("num_unq").cast("bigint").alias("NUM_UNQ_SUM"),
        F.sum("num_100").cast("bigint").alias("NUM_100_SUM"),
        F.sum(plays()).cast("bigint").alias("TOTAL_PLAYS_SUM"),
    ]


def running_totals(logs: DataFrame, cutoff) -> DataFrame:
    """Per-user running totals of rows up to ``cutoff`` (batch form of the streaming totals)."""
    return rows_until(logs, cutoff).groupBy("msno").agg(*running_total_aggregates())


def merge_partials(a: DataFrame, b: DataFrame) -> DataFrame:
    """Merge two partial running-total tables of disjoint row slices into the totals of all rows.

    Counts and sums add (a missing side counts as 0, a sum NULL on both sides
    becomes 0), the latest day is the later and the earliest the earlier one.
    Written as union + re-aggregation: one shuffle, no join.
    """
    cols = ["msno", *RUNNING_TOTAL_COLUMNS]
    both = a.select(*cols).unionByName(b.select(*cols))
    sums = ("DATE_COUNT", "TOTAL_SECS_SUM", "NUM_UNQ_SUM", "NUM_100_SUM", "TOTAL_PLAYS_SUM")
    typ = {"TOTAL_SECS_SUM": "double"}
    aggs = []
    for c in RUNNING_TOTAL_COLUMNS:
        if c in sums:
            t = typ.get(c, "bigint")
            aggs.append(F.coalesce(F.sum(c), F.lit(0).cast(t)).cast(t).alias(c))
        elif c == "DATE_MAX":
            aggs.append(F.max(c).alias(c))
        else:
            aggs.append(F.min(c).alias(c))
    return both.groupBy("msno").agg(*aggs)
