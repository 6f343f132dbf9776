"""Stored device sets, hourly counts and device rings: added in parts, repeated, and after an interrupted run."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from activity_analytics.operators.launches import dated_launches
from activity_analytics.operators.rings import linked_devices
from activity_analytics.plans import hourly_corrections as hourly
from activity_analytics.plans import stored_sets, stored_sets_sql
from activity_analytics.plans.batch_jobs import detail_store
from activity_analytics.sources.device_sets import ActiveDeviceSets, AreaSketches
from activity_analytics.sources.history_store import DeviceHistory
from tests.conftest import assert_same_rows, data_dir, duckdb_rows


def test_bitmaps_grow_by_date(spark, tmp_path):
    rng = random.Random(1)
    pairs = sorted({(f"2024-03-{rng.randrange(1, 29):02d}", f"mid_{rng.randrange(300)}") for _ in range(900)})
    rng.shuffle(pairs)
    sets = ActiveDeviceSets(spark, str(tmp_path))
    for part in (pairs[:400], pairs[300:], [(None, "a"), ("2024-03-01", None)]):
        sets.add(spark.createDataFrame(part, "log_date string, mid string"))
    for dates in (["2024-03-01"], ["2024-03-02", "2024-03-09", "2024-03-20"], sorted({d for d, _ in pairs}), ["1999-01-01"]):
        assert sets.count(dates) == len({m for d, m in pairs if d in dates})
    week = {d: len({m for e, m in pairs if int(d[-2:]) - 7 < int(e[-2:]) <= int(d[-2:])}) for d, _ in pairs}
    assert {r["log_date"]: r["active_7"] for r in sets.trailing().collect()} == week
    versions = sets.days.versions()
    sets.add(spark.createDataFrame([("2024-03-05", "new")], "log_date string, mid string"))
    assert [d for d, v in sets.days.versions().items() if v != versions[d]] == ["2024-03-05"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_area_returns_are_close_to_exact_counts(spark, folder):
    exact = {r[:3]: r[3:] for r in duckdb_rows(stored_sets_sql.EXACT_AREA_RETURNS_SQL, data_dir(folder))}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in stored_sets.area_return_estimates(spark, data_dir(folder)).collect()}
    assert found.keys() == exact.keys()
    for key, (devices, returned, either) in exact.items():
        assert all(abs(a - b) <= max(2, 0.05 * either) for a, b in zip(found[key], (devices, returned))), key


def test_sketches_count_many_devices_over_any_dates(spark, tmp_path):
    sketches = AreaSketches(spark, str(tmp_path))
    launches = spark.range(120_000).select(F.concat(F.lit("2024-03-0"), (F.col("id") % 3 + 1).cast("string")).alias("log_date"),
                                           F.when(F.col("id") % 2 == 0, "north").alias("area"), (F.col("id") % 90_000).cast("string").alias("mid"))
    for _ in range(2):
        sketches.add(launches)
    assert abs(sketches.estimate(["2024-03-01", "2024-03-02", "2024-03-03"]) - 90_000) < 0.05 * 90_000
    assert abs(sketches.estimate(["2024-03-01"], ["north"]) - 15_000) < 0.05 * 15_000


def test_hourly_counts_follow_the_detail_table(spark, tmp_path, monkeypatch):
    folder = data_dir("sf0.01")
    detail, counts = detail_store(spark, f"{tmp_path}/detail"), hourly.hourly_store(spark, f"{tmp_path}/hourly")
    detail.write_days(spark.read.parquet(f"{folder}/dau_detail.parquet"), version=0)
    hourly.load_hourly_counts(detail, counts)
    launches = dated_launches(spark.read.parquet(f"{folder}/topic_records.parquet"), keep=())
    with monkeypatch.context() as broken:
        # Ends the run after the counts are written, before the detail table is.
        broken.setattr(detail, "write_days", lambda *_: (_ for _ in ()).throw(OSError("injected failure")))
        with pytest.raises(OSError):
            hourly.merge_and_correct(launches, detail, counts)
    corrections = hourly.merge_and_correct(launches, detail, counts)
    assert_same_rows([tuple(r) for r in corrections.collect()], duckdb_rows(stored_sets_sql.HOURLY_COUNT_CORRECTIONS_SQL, folder), "corrections")
    recounted = hourly._counted_rows(detail.read()).groupBy("logdate", "loghour").count()
    assert_same_rows([tuple(r) for r in counts.read().where("devices > 0").collect()], [tuple(r) for r in recounted.collect()], "counts")
    assert hourly.merge_and_correct(launches, detail, counts).count() == 0


def test_rings_reach_over_many_devices(spark):
    chain = [(f"m{k:03d}", f"u{k + step}") for k in range(40) for step in (0, 1)]
    shared = [(f"s{k}", "everyone") for k in range(50)]
    found = {r["mid"]: tuple(r)[1:] for r in linked_devices(spark.createDataFrame([*chain, *shared, ("x", "1")], "mid string, uid string")).collect()}
    assert {found[m] for m, _ in chain} == {("m000", 40, 41)} and {found[m] for m, _ in shared} == {("s0", 50, 1)} and found["x"] == ("x", 1, 1)


def periods_by_hand(launches: list[tuple]) -> list[tuple]:
    single = {}
    for mid, ts, *state in launches:
        order = [(f is None, f or "") for f in state]
        single[mid, ts] = min(single.get((mid, ts), (order, state)), (order, state), key=lambda x: x[0])
    starts = []
    for (mid, ts), (_, state) in sorted(single.items()):
        if not starts or starts[-1][0] != mid or last != state:
            starts.append((mid, ts, *state))
        last = state
    ends = [b[1] if a[0] == b[0] else None for a, b in zip(starts, [*starts[1:], (None, None)])]
    return [(mid, ts, end, *state) for (mid, ts, *state), end in zip(starts, ends)]


def test_history_takes_late_launches(spark, tmp_path):
    rng = random.Random(4)
    fields = lambda: [rng.choice(["a", "b", None]), "north", "ios", rng.choice(["x", "x", "x", "y"]), None]
    launches = [(f"m{min(k % 9, 3)}", rng.randrange(-5, 300) * 1_000_000, *fields()) for k in range(500)]
    launches += [("m1", 9_000_000_000_000_000, *fields()), ("m1", 8_000_000_000_000_000, *fields())]  # made up: sent in microseconds
    schema = "mid string, ts bigint, uid string, area string, os string, ch string, vs string"
    history = DeviceHistory(spark, str(tmp_path))
    for part in (launches[100:350], launches[:120], launches[350:], launches[7:90], [(None, 1, *fields()), ("m1", None, *fields())]):
        history.add(spark.createDataFrame(part, schema))
    assert_same_rows([tuple(r) for r in history.read().collect()], periods_by_hand(launches), "periods")
