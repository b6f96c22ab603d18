"""Queries over a table of metric samples, as dashboard panels ask them.

A sample is (metric, job, instance, topic, ts, value); a series is the four
labels, a null topic being a value of its own. NaN values are stale markers.
Evaluation steps are instants on a fixed grid; a sample belongs to every
step t with t - window < ts <= t, found arithmetically and exploded (no join
against a step table).

Counter functions summarise each (series, step) in two levels: first per
hour-long chunk of sample time (a window over the chunk's samples finds
consecutive differences and resets), then across the chunks of the step,
which are at most window / 1 h + 1. So a long range over a busy series never
lands in one window partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationwatch.functions.ranking import rank_rows
from stationwatch.functions.timerange import stretch

SERIES = ("metric", "job", "instance", "topic")

# Display bands of the busy-percentage panels: (lower bound, colour), the
# first band having no lower bound.
BUSY_BANDS = ((None, "#299c46"), (80.0, "rgba(237, 129, 40, 0.89)"), (90.0, "#d44a3a"))

_CHUNK_MICROS = 3_600_000_000


def _micros(t: datetime) -> int:
    return int(round(t.timestamp() * 1_000_000))


def _span_micros(d: timedelta) -> int:
    return d.days * 86_400_000_000 + d.seconds * 1_000_000 + d.microseconds


def select_series(df: DataFrame, metric: str | None, matchers: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """Samples of `metric` whose labels satisfy every matcher (label, op,
    value) with op one of =, !=, =~, !~. Regexes are anchored at both ends;
    a missing label matches as the empty text; matching is case-sensitive."""
    out = df if metric is None else df.where(F.col("metric") == F.lit(metric))
    for label, op, value in matchers:
        text = F.coalesce(F.col(label), F.lit(""))
        if op == "=":
            cond = text == F.lit(value)
        elif op == "!=":
            cond = text != F.lit(value)
        elif op == "=~":
            cond = text.rlike(f"^(?:{value})$")
        elif op == "!~":
            cond = ~text.rlike(f"^(?:{value})$")
        else:
            raise ValueError(f"unknown label matcher {op!r}")
        out = out.where(cond)
    return out


def label_values(df: DataFrame, metric: str | None, label: str, matchers: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """Distinct values of `label` among the matching series."""
    return select_series(df, metric, matchers).select(label).distinct()


def step_count(start: datetime, end: datetime, step: timedelta) -> int:
    return int(math.floor((_micros(end) - _micros(start)) / _span_micros(step))) + 1


def assign_steps(df: DataFrame, start: datetime, end: datetime, step: timedelta, window: timedelta) -> DataFrame:
    """Each sample once per evaluation step t on the grid start + k * step
    (t <= end) with t - window < ts <= t, as column `step_ts`."""
    s0, st, win = _micros(start), _span_micros(step), _span_micros(window)
    last = step_count(start, end, step) - 1
    # Said of the column itself, so that the scan skips other times.
    df = df.where((F.col("ts") > F.lit(start - window)) & (F.col("ts") <= F.lit(end)))
    ts = F.unix_micros("ts")
    lo = F.greatest(F.ceil((ts - F.lit(s0)) / F.lit(st)), F.lit(0)).cast("bigint")
    hi = F.least(F.floor((ts + F.lit(win - 1) - F.lit(s0)) / F.lit(st)), F.lit(last)).cast("bigint")
    staged = df.withColumn("_lo", lo).withColumn("_hi", hi).where(F.col("_lo") <= F.col("_hi"))
    k = F.explode(F.sequence(F.col("_lo"), F.col("_hi")))
    return staged.withColumn("_k", k).withColumn(
        "step_ts", F.timestamp_micros(F.lit(s0) + F.col("_k") * F.lit(st))
    ).drop("_lo", "_hi", "_k")


def series_at(df: DataFrame, start: datetime, end: datetime, step: timedelta, lookback: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Each series' latest sample in (t - lookback, t] at every step t; a
    series whose latest sample there is a stale marker has no value at t."""
    stepped = assign_steps(df, start, end, step, lookback)
    latest = stepped.groupBy(*SERIES, "step_ts").agg(
        F.max_by("value", "ts").alias("value"), F.max("ts").alias("sample_ts")
    )
    return latest.where(~F.isnan("value"))


def _delta(value: Column, prev: Column) -> Column:
    """Counter growth between consecutive samples; a drop is a reset, after
    which the new value is the growth."""
    return F.when(prev.isNull(), F.lit(0.0)).when(value >= prev, value - prev).otherwise(value)


def range_summary(df: DataFrame, start: datetime, end: datetime, step: timedelta, window: timedelta) -> DataFrame:
    """Per series and step over (t - window, t]: n distinct samples, first and
    last sample (t1, v1, tk, vk) and the reset-corrected increase. Stale
    markers are skipped; identical repeated samples count once."""
    live = df.where(~F.isnan("value") & F.col("value").isNotNull())
    stepped = assign_steps(live, start, end, step, window).withColumn(
        "_chunk", F.floor(F.unix_micros("ts") / F.lit(_CHUNK_MICROS))
    )
    keys = [*SERIES, "step_ts"]
    inside = Window.partitionBy(*keys, "_chunk").orderBy("ts")
    prev_ts = F.lag("ts").over(inside)
    prev_v = F.lag("value").over(inside)
    copy = prev_ts.isNotNull() & (prev_ts == F.col("ts"))
    staged = stepped.select(
        *keys,
        "_chunk",
        "ts",
        "value",
        F.when(copy, F.lit(0)).otherwise(F.lit(1)).alias("_new"),
        F.when(copy, F.lit(0.0)).otherwise(_delta(F.col("value"), prev_v)).alias("_inc"),
    )
    chunks = staged.groupBy(*keys, "_chunk").agg(
        F.sum("_new").alias("n"),
        F.sum("_inc").alias("inc"),
        F.min("ts").alias("t_first"),
        F.min_by("value", "ts").alias("v_first"),
        F.max("ts").alias("t_last"),
        F.max_by("value", "ts").alias("v_last"),
    )
    across = Window.partitionBy(*keys).orderBy("_chunk")
    crossing = _delta(F.col("v_first"), F.lag("v_last").over(across))
    return (
        chunks.withColumn("_cross", crossing)
        .groupBy(*keys)
        .agg(
            F.sum("n").cast("bigint").alias("n"),
            F.sum(F.col("inc") + F.col("_cross")).alias("increase"),
            F.min("t_first").alias("t1"),
            F.min_by("v_first", "_chunk").alias("v1"),
            F.max("t_last").alias("tk"),
            F.max_by("v_last", "_chunk").alias("vk"),
        )
    )


def _seconds(name: str) -> Column:
    return F.unix_micros(name) / F.lit(1_000_000.0)


def _extrapolated_increase(window: timedelta) -> Column:
    """The increase extended to the window edges: a gap under 1.1 mean sample
    intervals counts whole, a longer one as half an interval, and the start
    never extends past where the counter would have been zero."""
    t1, tk = _seconds("t1"), _seconds("tk")
    end = _seconds("step_ts")
    begin = end - F.lit(_span_micros(window) / 1_000_000.0)
    sampled = tk - t1
    avg = F.try_divide(sampled, F.col("n") - F.lit(1))
    to_start = t1 - begin
    to_zero = F.try_divide(sampled * F.col("v1"), F.col("increase"))
    to_start = F.when((F.col("increase") > 0) & (to_zero < to_start), to_zero).otherwise(to_start)
    to_end = end - tk
    limit = avg * F.lit(1.1)
    span = (
        sampled
        + F.when(to_start < limit, to_start).otherwise(avg / 2)
        + F.when(to_end < limit, to_end).otherwise(avg / 2)
    )
    return F.try_divide(F.col("increase") * span, sampled)


def counter_increase(df: DataFrame, start: datetime, end: datetime, step: timedelta, window: timedelta) -> DataFrame:
    """Per series and step: the extrapolated, reset-corrected increase over
    (t - window, t]; series with fewer than two samples give no row."""
    summary = range_summary(df, start, end, step, window).where(F.col("n") >= 2)
    return summary.select(*SERIES, "step_ts", _extrapolated_increase(window).alias("increase"))


def counter_rate(df: DataFrame, start: datetime, end: datetime, step: timedelta, window: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Per series and step: the extrapolated increase divided by the window
    length in seconds."""
    secs = _span_micros(window) / 1_000_000.0
    inc = counter_increase(df, start, end, step, window)
    return inc.select(*SERIES, "step_ts", (F.col("increase") / F.lit(secs)).alias("rate"))


def counter_irate(df: DataFrame, start: datetime, end: datetime, step: timedelta, window: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Per series and step: the rate between the last two distinct samples in
    (t - window, t], the later value alone after a reset; no extrapolation.

    Each hour-long chunk of the window keeps its own last two samples (a
    window over the chunk), and the step takes the latest two of those: at
    most two per chunk, so no step's samples are gathered in one place.
    """
    live = df.where(~F.isnan("value") & F.col("value").isNotNull())
    keys = [*SERIES, "step_ts"]
    stepped = assign_steps(live, start, end, step, window).withColumn(
        "_chunk", F.floor(F.unix_micros("ts") / F.lit(_CHUNK_MICROS))
    )
    distinct = stepped.groupBy(*keys, "_chunk", "ts").agg(F.first("value").alias("value"))
    newest = Window.partitionBy(*keys, "_chunk").orderBy(F.desc("ts"))
    lasts = distinct.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= 2)
    pairs = lasts.groupBy(*keys).agg(
        F.slice(F.sort_array(F.collect_list(F.struct("ts", "value")), asc=False), 1, 2).alias("s")
    ).where(F.size("s") == 2)
    later, earlier = F.col("s")[0], F.col("s")[1]
    dt = (F.unix_micros(later["ts"]) - F.unix_micros(earlier["ts"])) / F.lit(1_000_000.0)
    grow = F.when(later["value"] < earlier["value"], later["value"]).otherwise(
        later["value"] - earlier["value"]
    )
    return pairs.select(*keys, (grow / dt).alias("irate"))


def aggregate_series(df: DataFrame, value_col: str, fn: str = "sum", by: Sequence[str] | None = None, without: Sequence[str] | None = None) -> DataFrame:
    """sum, avg or count of `value_col` across series at each step: by the
    given labels, or by all labels except `without` (global when neither).
    Adds n_series, the number of series combined."""
    if by is not None and without is not None:
        raise ValueError("give either by or without, not both")
    labels = list(by) if by is not None else [
        c for c in SERIES if without is not None and c not in without and c != "metric"
    ]
    agg = {"sum": F.sum, "avg": F.avg, "count": F.count}[fn]
    return df.groupBy(*labels, "step_ts").agg(
        agg(value_col).alias("value"), F.count(F.lit(1)).cast("bigint").alias("n_series")
    )


def transform_series(df: DataFrame, scale: float = -100.0, offset: float = 100.0, metric: str | None = None, keep: Column | None = None) -> DataFrame:
    """value -> offset + scale * value at every step (by default an idle
    ratio to a busy percentage), renaming the metric when given, then keeping
    the rows that satisfy `keep` (a comparison filter) when given."""
    out = df.withColumn("value", F.lit(offset) + F.lit(scale) * F.col("value"))
    if metric is not None:
        out = out.withColumn("metric", F.lit(metric))
    if keep is not None:
        out = out.where(keep)
    return out


def pivot_metrics(rates: DataFrame, value_col: str, columns: dict[str, str], labels: Sequence[str] = ("job", "instance", "topic")) -> DataFrame:
    """One row per (labels, step_ts) present for any metric, one column per
    metric (`columns` maps metric name to column name), null where absent.
    A single aggregation instead of a chain of full outer joins; a null topic
    groups with the other null topics."""
    return rates.groupBy(*labels, "step_ts").agg(
        *[
            F.max(F.when(F.col("metric") == F.lit(m), F.col(value_col))).alias(name)
            for m, name in columns.items()
        ]
    )


def series_ratio(rates: DataFrame, numerator: str, denominator: str, scale: float = 100.0, value_col: str = "rate") -> DataFrame:
    """scale * numerator / denominator for series matched one-to-one on their
    other labels at each step; null when the denominator is 0, no row when a
    series has no partner."""
    wide = pivot_metrics(rates, value_col, {numerator: "_num", denominator: "_den"})
    return wide.where(F.col("_num").isNotNull() & F.col("_den").isNotNull()).select(
        "job", "instance", "topic", "step_ts",
        F.try_divide(F.lit(scale) * F.col("_num"), F.col("_den")).alias("ratio"),
    )


def reduce_series(df: DataFrame) -> DataFrame:
    """Each series over the whole table: last value (NaN kept), last non-NaN
    value, min, max and total over non-NaN values, and the number of distinct
    samples."""
    distinct = df.groupBy(*SERIES, "ts").agg(F.first("value").alias("value"))
    live = F.when(~F.isnan("value"), F.col("value"))
    return distinct.groupBy(*SERIES).agg(
        F.max_by("value", "ts").alias("last"),
        F.max_by("value", F.when(~F.isnan("value"), F.col("ts"))).alias("last_not_nan"),
        F.min(live).alias("min"),
        F.max(live).alias("max"),
        F.sum(live).alias("total"),
        F.count(F.lit(1)).cast("bigint").alias("n_samples"),
    )


def sort_series(values: DataFrame, value_col: str = "value") -> DataFrame:
    """Series ordered by value ascending, ties by job, instance and topic
    (nulls first), with rank 1, 2, ..."""
    order = [F.col(value_col).asc(), F.col("job").asc_nulls_first(), F.col("instance").asc_nulls_first(), F.col("topic").asc_nulls_first()]
    return rank_rows(values, order, rank_col="rank")


def threshold_status(df: DataFrame, bands: Sequence[tuple[float | None, str]] = BUSY_BANDS, value_col: str = "value") -> DataFrame:
    """`band`: the colour of the highest band whose lower bound the value
    reaches (bounds inclusive), `N/A` for a null value."""
    v = F.col(value_col)
    ordered = sorted(bands, key=lambda b: -math.inf if b[0] is None else b[0], reverse=True)
    band = F.when(v.isNull(), F.lit("N/A"))
    for bound, colour in ordered:
        band = band.when(v >= F.lit(bound), F.lit(colour)) if bound is not None else band.otherwise(F.lit(colour))
    return df.withColumn("band", band)


def restarts(samples: DataFrame, chunk: timedelta = timedelta(hours=1)) -> DataFrame:
    """When each instance restarted: job, instance, running_until, running_again_at
    and n_series, the number of its counters that show it.

    A counter (a metric named `..._total` or `..._sum`) falls only when its instance
    restarts, between two of its samples. Such spans of one instance that overlap are
    one restart; spans that only touch are two. Repeated samples count once, NaN never.
    Samples are compared within chunks of time, and only a chunk's first and last go
    on to a window over the series, so that a long series is spread over many tasks.
    """
    counters = samples.where((F.col("metric").endswith("_total") | F.col("metric").endswith("_sum")) & ~F.isnan("value"))
    each = counters.groupBy(*SERIES, "ts").agg(F.max("value").alias("value")).withColumn("chunk", stretch("ts", chunk))
    sample = F.struct("ts", "value")
    inside = each.select(*SERIES, sample.alias("now"), F.lag(sample).over(Window.partitionBy(*SERIES, "chunk").orderBy("ts")).alias("before"))
    edges = each.groupBy(*SERIES, "chunk").agg(F.min(sample).alias("now"), F.max(sample).alias("last"))
    across = edges.select(*SERIES, "now", F.lag("last").over(Window.partitionBy(*SERIES).orderBy("chunk")).alias("before"))
    falls = inside.union(across).where("now.value < before.value").select(*SERIES, F.col("before.ts").alias("start"), F.col("now.ts").alias("end"))

    history = Window.partitionBy("job", "instance").orderBy("start", "end")
    reached = F.max("end").over(history.rowsBetween(Window.unboundedPreceding, -1))
    apart = falls.select("*", F.coalesce(F.col("start") >= reached, F.lit(True)).cast("int").alias("apart"))
    numbered = apart.withColumn("restart", F.sum("apart").over(history))
    return numbered.groupBy("job", "instance", "restart").agg(
        F.min("start").alias("running_until"), F.max("end").alias("running_again_at"), F.count_distinct(F.struct("metric", "topic")).alias("n_series")
    ).drop("restart")
