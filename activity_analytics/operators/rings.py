"""Rings of devices that share user accounts, directly or through other devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json_fields as J
from ..functions.barrier import where_computed
from .components import connected_components


def device_accounts(records: DataFrame) -> DataFrame:
    """Distinct ``mid, uid`` of all logs that carry both as a non-empty text or a number."""
    parsed = records.select(J.json_object(F.col("value")).alias("log"))
    pairs = parsed.select(*(J.scalar_text(J.field(F.col("log"), name)).alias(name) for name in ("mid", "uid")))
    return where_computed(pairs, (F.col("mid") != "") & (F.col("uid") != "")).distinct()


def linked_devices(pairs: DataFrame) -> DataFrame:
    """``mid, ring_id, devices, accounts`` per device of ``pairs(mid, uid)``.

    Each account links its devices to the smallest of them, so an account that very many
    devices share adds one link per device. ``ring_id`` is the ring's smallest device id.
    """
    owner = pairs.groupBy("uid").agg(F.min("mid").alias("first"))
    links = pairs.join(owner, "uid").where("mid <> first").select(F.col("first").alias("u"), F.col("mid").alias("v"))
    members = (pairs.select("mid").distinct().join(connected_components(links).withColumnRenamed("node", "mid"), "mid", "left")
               .select("mid", F.coalesce("component", "mid").alias("ring_id")))
    devices = members.groupBy("ring_id").agg(F.count("*").alias("devices"))
    accounts = owner.join(members, F.col("first") == F.col("mid")).groupBy("ring_id").agg(F.count("*").alias("accounts"))
    return members.join(devices.join(accounts, "ring_id"), "ring_id").select("mid", "ring_id", "devices", "accounts")
