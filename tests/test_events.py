"""Events: field discovery, and streams that are fed late, repeated and unordered rows between restarts."""

import json
import os
import tempfile

import pytest

from starlens import jobs
from starlens.plans.fields import field_profile
from starlens.sources.tables import read_table
from starlens.sql import reference_sql
from starlens.streaming import events, keyed_store, order_lines
from tests.conftest import tables
from tests.oracle import duckdb_rows


def test_fields_of_made_up_texts(spark):
    texts = [
        '{"a": 1, "b": {"c": "x", "d": [1, {"e": 2}]}}', '{"a": -2.5, "b": {"c": "é"}, "n": null}', '{"a": "1", "t": true}',
        '{"a": 1e400}', '{"b.c": "y", "b": {"c": "z"}}', '{"": {"": 12345678901234567890}}', '{"s": "\\ud800"}', "{}", None, None,
        "", "[1]", "7", '{"a": 1, "a": 1}', '{"b": {"x": 1, "x": 2}}', '{"a": NaN}', '{"a": 1} 2', "{'a': 1}", '{"a": 01}',
    ]
    found = field_profile(spark.createDataFrame([(t,) for t in texts], "props string").repartition(3), "props")
    assert {tuple(r) for r in found.collect()} == {
        ("a", "number", 3, -2.5, float("inf"), None, None), ("a", "string", 1, None, None, "1", "1"),
        ("b", "object", 3, None, None, None, None), ("b.c", "string", 3, None, None, "x", "é"),
        ("b.d", "array", 1, None, None, None, None), ("n", "null", 1, None, None, None, None),
        ("t", "boolean", 1, None, None, None, None), ("", "object", 1, None, None, None, None),
        (".", "number", 1, 12345678901234567890.0, 12345678901234567890.0, None, None),
        ("s", "string", 1, None, None, "?", "?"),
        (None, "missing", 2, None, None, None, None), (None, "invalid", 9, None, None, None, None),
    }


def test_fields_of_the_events(spark):
    folder = tables("odd")
    found = {(r.field, r.value_type): r for r in jobs.event_field_profile(spark, folder).collect()}
    props = [r.props for r in read_table(spark, folder, "events").select("props").collect()]
    numbers = [json.loads(p)["k"] for p in props if p and p.startswith('{"k"')]
    k = found["k", "number"]
    assert (k.row_count, k.min_number, k.max_number) == (len(numbers), min(numbers), max(numbers))
    assert sum(r.row_count for r in found.values()) >= len(props)


@pytest.fixture
def landing(spark):
    """A folder of tables whose files arrive in four parts, out of order."""
    folder = tempfile.mkdtemp(prefix="starlens-landing-")
    parts = {}
    for name in ("events", "orders", "lineitem"):
        os.makedirs(f"{folder}/{name}.parquet")
        source = read_table(spark, tables("odd"), name)
        parts[name] = source.randomSplit([1.0] * 4, seed=len(name))

    def arrive(name, part):
        parts[name][part].coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")

    return folder, arrive


@pytest.mark.parametrize("job", ["streaming_event_counts", "streaming_quiet_users", "streaming_order_lines"])
def test_restarted_streams_end_like_one_run(spark, landing, job):
    folder, arrive = landing
    names = ["orders", "lineitem"] if "order" in job else ["events"]
    for name in names:
        arrive(name, 0)
    run_dir = tempfile.mkdtemp(prefix="starlens-run-")
    first = getattr(jobs, job)(spark, folder, run_dir)
    assert first.count()
    arrive(names[-1], 1)
    getattr(jobs, job)(spark, folder, run_dir)
    for name in names:
        for part in (1, 2, 3):
            if (name, part) != (names[-1], 1):
                arrive(name, part)
    found = getattr(jobs, job)(spark, folder, run_dir).collect()
    _, expected = duckdb_rows(tables("odd"), reference_sql()[job])
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_bounded_delay_drops_state(spark, landing):
    """With a bound on delays, past hours, intervals and waiting rows leave the state."""
    folder, arrive = landing
    for name in ("events", "orders", "lineitem"):
        for part in range(4):
            arrive(name, part)
    long, tight = "4000 days", "1 hour"
    streams = {
        "counts": lambda late: events.hourly_counts(jobs._stream(spark, folder, "events"), late),
        "activity": lambda late: events.user_activity(jobs._stream(spark, folder, "events"), late_by=late),
        "lines": lambda late: order_lines.matched_lines(
            jobs._stream(spark, folder, "orders"), jobs._stream(spark, folder, "lineitem"), late_by=late
        ),
    }
    for name, rows in streams.items():
        left = {}
        for late in (long, tight):
            mode = "append" if name == "lines" else "update"
            work = tempfile.mkdtemp(prefix="starlens-run-")
            query = keyed_store.run(rows(late), f"{work}/table", f"{work}/checkpoint", mode)
            state = [s for p in query.recentProgress for s in p["stateOperators"]]
            left[late] = state[-1]["numRowsTotal"]
        assert left[tight] < left[long], name
