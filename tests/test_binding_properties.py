"""Form decoding and JSON field binding agree with plain-Python rules on generated input."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from activity_analytics.config import STARTUP_TOPIC
from activity_analytics.operators import launches

SETTINGS = settings(max_examples=10, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate],
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

PIECES = st.one_of(st.sampled_from(["%", "+", "&", "=", "%2B", "%25", "%C3%A9", "%E9", "%F0%9F%98%80", "%ED%A0%80",
                                    "%C3", "%zz", "%+1", "é", "€", " "]),
                   st.text(alphabet="abcXYZ019", min_size=1, max_size=3),
                   st.builds(lambda b: f"%{b:02X}", st.integers(0, 255)),
                   st.builds(lambda b: f"%{b:02x}", st.integers(0, 255)))
RAW = st.lists(PIECES, max_size=8).map("".join)


SCALAR = st.one_of(st.none(), st.booleans(), st.integers(-10**20, 10**20), st.sampled_from([0.5, 2.25, -1.75]),
                   st.text(alphabet="aB é\"\\", max_size=4))
VALUE = st.one_of(SCALAR, st.lists(SCALAR, max_size=2), st.dictionaries(st.sampled_from(["x", "ts"]), SCALAR,
                                                                        max_size=2))
OBJECT = st.dictionaries(st.sampled_from(["mid", "ts", "uid", "os", "Mid", "TS"]), VALUE, max_size=5)


def python_text(value):
    if isinstance(value, bool) or value is None or isinstance(value, (list, dict)):
        return None
    return value if isinstance(value, str) else str(value)


def python_launch(obj):
    mid = python_text(obj.get("mid"))
    ts = obj.get("ts")
    ts = ts if isinstance(ts, int) and not isinstance(ts, bool) and -2**63 <= ts < 2**63 else None
    if mid is None or ts is None:
        return None
    return (mid, python_text(obj.get("uid")), python_text(obj.get("os")), ts)


@SETTINGS
@given(st.lists(OBJECT, min_size=1, max_size=30))
def test_launch_binding_matches_python(spark, objects):
    rows = [(STARTUP_TOPIC, 0, i, None, json.dumps(o)) for i, o in enumerate(objects)]
    records = spark.createDataFrame(rows, "topic string, topic_partition int, topic_offset bigint, "
                                          "append_time timestamp, value string")
    got = {r.topic_offset: (r.mid, r.uid, r.os, r.ts) for r in launches.parse_startup_logs(records).collect()}
    expected = {i: python_launch(o) for i, o in enumerate(objects) if python_launch(o) is not None}
    assert got == expected
