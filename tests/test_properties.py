"""Property tests of the dedup rules against a brute-force statement, on generated launches."""

from __future__ import annotations

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from activity_analytics.operators import dedup

TEXT = st.one_of(st.none(), st.sampled_from(["", "a", "b", "B", "é"]))
ROW = st.tuples(st.sampled_from(["mid_1", "mid_1", "mid_1", "mid_2", "mid_3", "mid_3 "]),  # mid_1 is hot
                st.integers(0, 6), TEXT, TEXT, st.sampled_from(["d1", "d2"]), st.integers(0, 3))
SCHEMA = ("mid string, ts bigint, uid string, os string, log_date string, batch int, appid string, area string, "
          "ch string, type string, vs string, log_hour string")


def _frame(spark, rows):
    return spark.createDataFrame([(m, t, u, o, d, b, "x", "y", None, "startup", "1", "00")
                                  for m, t, u, o, d, b in rows], SCHEMA)


def _key(r):
    # Ascending with nulls last, as the operators order text fields.
    return tuple((v is None, v or "") for v in r)


def canon(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def brute_first(rows, by_batch):
    best = {}
    for m, t, u, o, d, b in rows:
        rank = ((b,) if by_batch else ()) + (t,) + _key((u, "x", "y", o, None, "startup", "1"))
        if (d, m) not in best or rank < best[(d, m)][0]:
            best[(d, m)] = (rank, (m, t, u, o, d, b))
    return canon(v[1] for v in best.values())


@settings(max_examples=10, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=0, max_size=30))
def test_first_launch_and_first_arrival_match_brute_force(spark, rows):
    df = _frame(spark, rows)
    first = dedup.first_launch_per_day(df)
    assert first.count() == len({(d, m) for m, _, _, _, d, _ in rows})
    assert canon((r.log_date, r.mid, r.ts, r.uid, r.os) for r in first.collect()) == \
        canon((d, m, t, u, o) for m, t, u, o, d, _ in brute_first(rows, by_batch=False))
    arrival = dedup.first_arrival_per_day(df, batch_col="batch")
    assert canon((r.mid, r.ts, r.uid, r.os, r.log_date, r.batch) for r in arrival.collect()) == \
        brute_first(rows, by_batch=True)
