"""What devices do over time: sessions, profiles, growth, funnels and clock offsets.

One device may send a large part of all logs. Each operator therefore sums up a
device's rows per time slot or day before it puts them in order, so that no task has to
hold or sort all rows of one device.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import LAUNCH_TIE_BREAK
from ..functions.barrier import where_computed
from .binding import bind_json_logs
from .collector import decode_form_logs
from .dedup import earliest_per_key, launch_order

SESSION_GAP_MS = 30 * 60 * 1000
HOUR_MS = 60 * 60 * 1000
MINUTE_MS = 60_000


def _slot(width_ms: int) -> Column:
    """Number of the ``width_ms`` slot of the clock that holds ``ts``, also before 1970."""
    return F.expr(f"ts div {width_ms} + if(ts % {width_ms} < 0, -1, 0)")


def session_lengths(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions of each device: ``mid, session_start, session_end, length_ms, actions``.

    ``events``: mid, ts. An action ``gap_ms`` or more after the previous one starts a
    new session. Actions in one slot of ``gap_ms`` always share a session, so slots
    are summed up first and only they are put in order.
    """
    slots = events.groupBy("mid", _slot(gap_ms).alias("slot")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("actions"))
    in_order = Window.partitionBy("mid").orderBy("slot")
    pause = F.try_subtract(F.col("first"), F.lag("last").over(in_order))
    numbered = (slots.withColumn("starts", F.coalesce(pause >= gap_ms, F.lit(True)).cast("int"))
                .withColumn("session", F.sum("starts").over(in_order)))
    return (numbered.groupBy("mid", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 F.sum("actions").alias("actions"))
            .select("mid", "session_start", "session_end",
                    (F.col("session_end") - F.col("session_start")).alias("length_ms"), "actions"))


def actions_with_launch(actions: DataFrame, launches: DataFrame) -> DataFrame:
    """Each action with its device's latest launch up to then: columns of ``actions``, ``launch_ts, ch, vs``.

    ``actions`` has mid and ts; ``launches`` has the launch fields. Launches of equal ts
    are settled by their other fields. An action finds its launch within its own hour;
    the last launch of the hours before comes from a table of one row per device and
    hour. Both inputs are read twice, so pass stored tables rather than parsed text.
    """
    known = earliest_per_key(launches, ("mid", "ts"), launch_order()).select(
        "mid", "ts", F.struct(F.col("ts").alias("launch_ts"), "ch", "vs").alias("launch"))
    rows = actions.select("mid", "ts", F.struct(*actions.columns).alias("action"))
    both = rows.unionByName(known, allowMissingColumns=True).withColumn("hour", _slot(HOUR_MS))

    up_to_now = (Window.partitionBy("mid", "hour").orderBy("ts", F.col("action").isNotNull())
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = both.withColumn("launch", F.last("launch", ignorenulls=True).over(up_to_now)).where("action is not null")

    hours_before = Window.partitionBy("mid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("mid", "hour").agg(F.max("launch").alias("last")) \
        .select("mid", "hour", F.last("last", ignorenulls=True).over(hours_before).alias("carried"))
    return within.join(carried, ["mid", "hour"]) \
        .select("action.*", F.coalesce("launch", "carried").alias("launch")).select(*actions.columns, "launch.*")


def device_profiles(dated: DataFrame) -> DataFrame:
    """One row per device: first and last date, active days, longest daily streak, fields of the latest launch.

    ``dated``: launches with ``log_date``. A null field of the latest launch is not
    filled from an older one. Repeated launches change nothing.
    """
    latest = [F.col("ts").desc(), *[F.col(c).asc_nulls_last() for c in LAUNCH_TIE_BREAK]]
    days = earliest_per_key(dated, ("mid", "log_date"), latest)
    # Dates in a row keep the same distance to their position.
    position = F.row_number().over(Window.partitionBy("mid").orderBy("log_date"))
    streaks = days.withColumn("streak", F.date_sub(F.to_date("log_date"), position)).groupBy("mid", "streak").agg(
        F.min("log_date").alias("first_date"), F.max("log_date").alias("last_date"), F.count("log_date").alias("days"),
        F.max(F.struct("ts", "uid", "area", "os", "ch", "vs")).alias("latest"))
    return streaks.groupBy("mid").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.sum("days").alias("active_days"), F.max("days").alias("longest_streak"), F.max("latest").alias("latest")) \
        .select("mid", "first_date", "last_date", "active_days", "longest_streak",
                *[f"latest.{c}" for c in ("uid", "area", "os", "ch", "vs")])


def daily_growth(active: DataFrame) -> DataFrame:
    """Per date with active devices: ``log_date, active, new_devices, retained, returned, lost``.

    ``active``: log_date, mid; pairs may repeat. Retained devices were also active on
    the day before, returned ones only earlier; lost ones were active on the day
    before but not on this date.
    """
    days = active.select(F.to_date("log_date").alias("day"), "mid").where("day is not null").distinct()
    in_order = Window.partitionBy("mid").orderBy("day")
    since = F.date_diff("day", F.lag("day").over(in_order))
    until = F.date_diff(F.lead("day").over(in_order), "day")
    kinds = days.select(
        "day", F.when(since.isNull(), "new").when(since == 1, "retained").otherwise("returned").alias("kind"),
        F.when(until == 1, None).otherwise("lost").alias("next_kind"))
    marks = kinds.select(F.inline(F.array(
        F.struct("day", "kind"), F.struct(F.date_add("day", 1).alias("day"), F.col("next_kind").alias("kind")))))

    def number(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind)

    return marks.groupBy("day").agg(
        F.count_if(F.col("kind") != "lost").alias("active"), number("new").alias("new_devices"),
        number("retained").alias("retained"), number("returned").alias("returned"), number("lost").alias("lost")) \
        .where("active > 0").select(F.col("day").cast("string").alias("log_date"), "active", "new_devices",
                                    "retained", "returned", "lost")


def view_to_cart_funnel(dated_events: DataFrame) -> DataFrame:
    """Per local date and product: devices that viewed it, and those that put it into the cart from then on."""
    moments = dated_events.where("itemid is not null").groupBy("log_date", "itemid", "mid").agg(
        F.min(F.when(F.col("evid") == "view_item", F.col("ts"))).alias("viewed"),
        F.max(F.when(F.col("evid") == "add_cart", F.col("ts"))).alias("carted"))
    return moments.where("viewed is not null").groupBy("log_date", "itemid").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("carted") >= F.col("viewed")).alias("carted"))


def device_clock_offsets(uploads: DataFrame) -> DataFrame:
    """Median of client time minus receive time per device: ``mid, uploads, offset_ms``.

    Uploads count once per id, and only with a usable log, a device id and a client
    time of 1 to 15 digits. Equal offsets are counted first, then those of each minute;
    only the minutes that hold the middle are put in order, so one device's offsets are
    spread over many tasks.
    """
    timed = uploads.where(F.col("client_time").rlike(r"\A[0-9]{1,15}\z"))
    logs = decode_form_logs(timed, keep=("upload_id", "received_ms", "client_time"))
    bound = bind_json_logs(logs, "log", ("mid",), keep=("upload_id", "received_ms", "client_time"))
    offsets = where_computed(bound.select("upload_id", "mid", (F.col("client_time").cast("long") - F.col("received_ms"))
                                          .alias("offset")), F.col("mid").isNotNull()).dropDuplicates(["upload_id"])

    counted = offsets.groupBy("mid", "offset").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("minute", F.floor(F.col("offset") / MINUTE_MS))
    # The middle places, counted from 1, are (uploads + 1) div 2 and uploads div 2 + 1.
    holds_middle = "up_to >= (uploads + 1) div 2 and up_to - n < uploads div 2 + 1"
    device = Window.partitionBy("mid")
    minutes = counted.groupBy("mid", "minute").agg(F.sum("n").alias("n")) \
        .withColumn("up_to", F.sum("n").over(device.orderBy("minute"))).withColumn("uploads", F.sum("n").over(device)) \
        .where(holds_middle).select("mid", "minute", "uploads", (F.col("up_to") - F.col("n")).alias("before"))
    within = Window.partitionBy("mid", "minute").orderBy("offset")
    middle = counted.join(minutes, ["mid", "minute"]) \
        .withColumn("up_to", F.col("before") + F.sum("n").over(within)).where(holds_middle)
    return middle.groupBy("mid").agg(F.max("uploads").alias("uploads"), F.avg("offset").alias("offset_ms"))
