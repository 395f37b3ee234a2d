"""Operators along time: states as of an event, peaks of running sums, fullest spans, periods.

A key may hold a large share of all rows.  Each operator therefore cuts time into stretches
and works on a key and a stretch at once; what one stretch has to know of the others is a
single row for each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkforge.functions.times import day_of, epoch_seconds, floor_to_hour
from linkforge.session import written


def as_of_join(events: DataFrame, states: DataFrame, key: str, at: str, since: str) -> DataFrame:
    """Add to each event the columns of the latest state of its key at or before its time.

    ``events`` has ``key`` and a time ``at``; ``states`` has ``key``, a time ``since`` and further
    columns, which are NULL where an event has no state yet.  Events without a key have
    none.  Of states with equal key and time the greatest counts.
    """
    # Read for their days, their times and those without a key: written, they are made only once.
    events = written(events, "dated-events")
    carried = [c for c in states.columns if c != key]
    state = F.struct(since, *[c for c in carried if c != since])
    days = [key, "_day"]
    changes = states.select(key, day_of(since).alias("_day"), F.col(since).alias("_at"), state.alias("_state"))
    happened = events.filter(F.col(key).isNotNull()).select(
        key, day_of(at).alias("_day"), F.col(at).alias("_at"), F.struct(*events.columns).alias("_event")
    )
    # The last state of each day, carried on to later days that have events.
    last = changes.groupBy(*days).agg(F.max("_state").alias("_state"), F.lit(False).alias("_wanted"))
    wanted = happened.select(*days).distinct().withColumn("_wanted", F.lit(True))
    by_day = last.unionByName(wanted, allowMissingColumns=True).groupBy(*days).agg(
        F.max("_state").alias("_state"), F.max("_wanted").alias("_wanted")
    )
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    opening = by_day.withColumn("_state", F.last("_state", ignorenulls=True).over(earlier)).filter("_wanted and _state is not null")
    rows = happened.withColumn("_order", F.lit(2)).unionByName(changes.withColumn("_order", F.lit(1)), allowMissingColumns=True)
    rows = rows.unionByName(opening.drop("_wanted").withColumn("_order", F.lit(0)), allowMissingColumns=True)
    # An opening state has no time and so comes first.
    upto = Window.partitionBy(*days).orderBy("_at", "_order", "_state").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = rows.withColumn("_state", F.last("_state", ignorenulls=True).over(upto)).filter("_event is not null")
    found = joined.select("_event.*", *[F.col("_state").getField(c).alias(c) for c in carried])
    return found.unionByName(events.filter(F.col(key).isNull()), allowMissingColumns=True)


def running_peak(changes: DataFrame, key: str, at: str, change: str) -> DataFrame:
    """The highest running sum of ``change`` for each key, and the earliest time that has it.

    Changes of one time count together.  Returns ``key, peak, peak_from``.
    """
    moments = changes.groupBy(key, at).agg(F.sum(change).alias("_change")).withColumn("_day", day_of(at))
    within = Window.partitionBy(key, "_day").orderBy(at)
    running = moments.withColumn("_sum", F.sum("_change").over(within))
    days = running.groupBy(key, "_day").agg(
        F.sum("_change").alias("_change"), F.max("_sum").alias("_peak"), _earliest(at, "_sum").alias("_from")
    )
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    peaks = days.withColumn("_peak", F.col("_peak") + F.coalesce(F.sum("_change").over(before), F.lit(0)))
    return peaks.groupBy(key).agg(F.max("_peak").alias("peak"), _earliest("_from", "_peak").alias("peak_from"))


def fullest_span(events: DataFrame, key: str, at: str, seconds: int) -> DataFrame:
    """The most events of each key within any ``seconds``, and the earliest event that starts such a span.

    A span includes its start and excludes its end, and is at most an hour long.
    Returns ``key, peak, peak_start``.
    """
    moments = events.groupBy(key, at).agg(F.count(F.lit(1)).alias("_n"))
    hour = floor_to_hour(at)
    micros = (epoch_seconds(at) * 1_000_000).cast("long")
    # A span may reach into the next hour, so its first events also count at the end of the hour before.
    reaches_back = F.col(at) < hour + F.make_dt_interval(secs=F.lit(seconds))
    copied = F.array(F.struct(hour.alias("hour"), F.lit(True).alias("starts"))), F.array(
        F.struct(hour.alias("hour"), F.lit(True).alias("starts")),
        F.struct((hour - F.make_dt_interval(hours=F.lit(1))).alias("hour"), F.lit(False).alias("starts")),
    )
    rows = moments.select(key, at, "_n", micros.alias("_micros"), F.inline(F.when(reaches_back, copied[1]).otherwise(copied[0])))
    ahead = Window.partitionBy(key, "hour").orderBy("_micros").rangeBetween(0, seconds * 1_000_000 - 1)
    spans = rows.withColumn("_held", F.sum("_n").over(ahead)).filter("starts")
    return spans.groupBy(key).agg(F.max("_held").alias("peak"), _earliest(at, "_held").alias("peak_start"))


def periods(states: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """Stretches of neighbouring states with equal values: ``key, valid_from, valid_to, value, states``.

    ``states`` has one row for each key and time.  ``valid_to`` is the start of the next
    period, NULL for the last.
    """
    in_time = Window.partitionBy(key).orderBy(at)
    # A state that is the first of its key has no earlier value, not even an equal one.
    numbered = states.withColumns({"_number": F.row_number().over(in_time), "_before": F.lag(value).over(in_time)})
    starts = numbered.filter((F.col("_number") == 1) | ~F.col(value).eqNullSafe(F.col("_before")))
    totals = states.groupBy(key).agg(F.count(F.lit(1)).alias("_total"))
    following = starts.withColumns({"valid_to": F.lead(at).over(in_time), "_next": F.lead("_number").over(in_time)})
    held = F.coalesce(F.col("_next"), F.col("_total") + 1) - F.col("_number")
    return following.join(totals, key).select(key, F.col(at).alias("valid_from"), "valid_to", value, held.cast("long").alias("states"))


def _earliest(at: str, highest: str) -> Column:
    """The earliest ``at`` among the rows with the highest value."""
    return F.max_by(at, F.struct(F.col(highest), -epoch_seconds(at)))
