"""Data-quality reports over the topics, the detail table and the seen set."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import COLLECTOR_TZ, EVENT_TOPIC, STARTUP_TOPIC
from ..functions import json_fields as J
from ..functions.barrier import where_computed
from ..functions.localtime import local_date, local_hour


def misrouted_records(records: DataFrame) -> DataFrame:
    """Records whose topic disagrees with their own ``type``: routing by text search misplaced them.

    A startup-topic record is misrouted unless ``type`` is exactly the string
    ``startup``; an event-topic record is misrouted when ``type`` is ``startup`` in
    any letter case. Values that are not JSON objects are ignored.
    """
    obj = records.select("topic", "topic_partition", "topic_offset",
                         J.json_object(F.col("value")).alias("_obj"))
    member = obj.select("topic", "topic_partition", "topic_offset", J.field(F.col("_obj"), "type").alias("_type"),
                        F.col("_obj").isNotNull().alias("_is_object"))
    typed = member.select("topic", "topic_partition", "topic_offset",
                          J.any_text(F.col("_type")).alias("type"),
                          (J.kind(F.col("_type")) == "STRING").alias("_is_string"), "_is_object")
    startup_word = F.col("_is_string") & (F.col("type") == "startup")
    startup_any_case = F.col("_is_string") & (F.lower(F.col("type")) == "startup")
    wrong = (((F.col("topic") == STARTUP_TOPIC) & ~F.coalesce(startup_word, F.lit(False)))
             | ((F.col("topic") == EVENT_TOPIC) & F.coalesce(startup_any_case, F.lit(False))))
    return where_computed(typed, F.col("_is_object") & wrong).select("topic", "topic_partition", "topic_offset",
                                                                      "type")


def duplicate_messages(records: DataFrame) -> DataFrame:
    """Message texts stored more than once in a topic, with their number of copies.

    Texts are long and copies are rare, so the shuffle is kept small in two
    steps: group on ``(topic, xxhash64(value), length(value))`` to find candidate
    repeats (16 bytes per record cross the network, and partial aggregation
    folds copies map-side), then shuffle only the candidates' texts and count
    exact equal texts, which also settles hash collisions.
    """
    keyed = records.select("topic", "value", F.xxhash64("value").alias("_h"), F.length("value").alias("_n"))
    candidates = (keyed.groupBy("topic", "_h", "_n").agg(F.count(F.lit(1)).alias("_c"))
                  .where(F.col("_c") > 1).drop("_c"))
    repeated = keyed.join(candidates, ["topic", "_h", "_n"], "left_semi")
    return (repeated.groupBy("topic", "value").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def reconcile_seen_and_detail(seen: DataFrame, detail: DataFrame) -> DataFrame:
    """(date, device) pairs held by only one store: ``seen_only`` or ``detail_only``.

    A tagged union and one aggregation replace a distinct on each side plus a full
    outer join: one shuffle instead of three.
    """
    tagged = (seen.select("log_date", "mid", F.lit(1).alias("_in"))
              .unionByName(detail.select(F.col("logdate").alias("log_date"), "mid", F.lit(2).alias("_in"))))
    sides = tagged.groupBy("log_date", "mid").agg(F.bit_or("_in").alias("_in"))
    return (sides.where(F.col("_in") != 3)
            .select("log_date", "mid",
                    F.when(F.col("_in") == 1, F.lit("seen_only")).otherwise(F.lit("detail_only")).alias("side")))


def detail_duplicate_keys(detail: DataFrame) -> DataFrame:
    """Detail keys stored more than once, with their row count and ts range."""
    return (detail.groupBy("logdate", "mid")
            .agg(F.count(F.lit(1)).alias("rows_count"), F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"))
            .where(F.col("rows_count") > 1))


def stream_batch_divergence(dated: DataFrame, tz: str, batch_col: str = "batch_start") -> DataFrame:
    """Pairs whose streamed launch (first arrival batch, earliest ts in it) is not their earliest launch overall.

    One aggregation per pair: ``min(ts)`` over all launches and ``min((batch, ts))``
    for the first batch; ties on text fields do not change either ts.
    """
    per_pair = dated.groupBy("log_date", "mid").agg(
        F.min("ts").alias("batch_ts"),
        F.min(F.struct(F.col(batch_col).alias("b"), F.col("ts").alias("t"))).alias("_first"))
    diverged = per_pair.where(F.col("_first.t") != F.col("batch_ts"))
    return diverged.select("log_date", "mid", F.col("_first.t").alias("stream_ts"), "batch_ts",
                           local_hour(F.col("_first.t"), tz).alias("stream_hour"),
                           local_hour(F.col("batch_ts"), tz).alias("batch_hour"))


def log_schema_drift(records: DataFrame, tz: str = COLLECTOR_TZ) -> DataFrame:
    """Fields of the logs per arrival date and topic: ``log_date, topic, field, json_type, records, is_new``.

    Every top-level member of a JSON object counts, known to the other jobs or not. ``is_new``
    marks a field and type that the topic had on no earlier date.
    """
    members = J.json_object(F.col("value")).try_cast("map<string,variant>")
    each = records.select(local_date(F.unix_millis("append_time"), tz).alias("log_date"), "topic",
                          F.explode(members).alias("field", "value"))
    kind = J.kind(F.col("value"))
    json_type = (F.when(J.is_text_kind(kind) & (kind != "STRING"), "number").when(kind.startswith("OBJECT"), "object")
                 .when(kind.startswith("ARRAY"), "array").when(kind.isin("STRING", "BOOLEAN"), F.lower(kind)).otherwise("null"))
    counted = (each.select("log_date", "topic", "field", json_type.alias("json_type"))
               .groupBy("log_date", "topic", "field", "json_type").agg(F.count("*").alias("records")))
    first = F.min("log_date").over(Window.partitionBy("topic", "field", "json_type"))
    return counted.withColumn("is_new", F.col("log_date") == first)
