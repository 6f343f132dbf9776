"""Bind JSON log text to typed launch and event records, with reject reasons.

A record is usable when its text is a JSON object with a non-null ``mid`` (JSON
string or number) and a JSON-integer ``ts``. Records that fail are kept apart with
the first failing check: ``bad_json``, ``missing_mid`` or ``missing_ts``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json_fields as J
from ..functions.barrier import where_computed

REASON = "reason"


def bind_json_logs(df: DataFrame, text_col: str, text_fields: Sequence[str],
                   int_fields: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Columns ``keep``, then each text field, each int field, ``ts`` and ``reason``.

    ``reason`` is null for a usable record. Field extraction reads only the named
    members of each parsed object; unknown members are ignored.
    """
    keep = list(keep)
    names = list(dict.fromkeys([*text_fields, *int_fields, "ts"]))
    parsed = df.select(*keep, J.json_object(F.col(text_col)).alias("_obj"))
    members = parsed.select(*keep, "_obj", *[J.field(F.col("_obj"), n).alias(f"_m_{n}") for n in names])
    typed: list[Column] = [F.col(c) for c in keep]
    typed += [J.scalar_text(F.col(f"_m_{n}")).alias(n) for n in text_fields]
    typed += [J.integer32(F.col(f"_m_{n}")).alias(n) for n in int_fields]
    typed += [J.integer64(F.col("_m_ts")).alias("ts"), F.col("_obj").isNull().alias("_bad_json")]
    out = members.select(*typed)
    reason = (F.when(F.col("_bad_json"), F.lit("bad_json"))
              .when(F.col("mid").isNull(), F.lit("missing_mid"))
              .when(F.col("ts").isNull(), F.lit("missing_ts")))
    return out.withColumn(REASON, reason).drop("_bad_json")


def usable(bound: DataFrame) -> DataFrame:
    """Rows of a bound table that passed every check, without the reason column."""
    return where_computed(bound, F.col(REASON).isNull()).drop(REASON)


def rejected(bound: DataFrame) -> DataFrame:
    """Rows of a bound table that failed a check, with the reason."""
    return where_computed(bound, F.col(REASON).isNotNull())
