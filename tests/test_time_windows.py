"""Event-time windows that overlap or leave gaps: their rows against a plain model, and the groups held to find them."""

from collections import defaultdict

import pytest

from streamkeel.operators.time_windows import event_windows_first_min

SCHEMA = "seq long, id string, ts long, temperature double"


def windows_of(readings, size, slide):
    """(id, start) -> first-arrived ts, minimum temperature, count."""
    found = defaultdict(list)
    for seq, sensor, ts, temperature in readings:
        for start in range(ts // slide * slide, ts - size, -slide):
            found[sensor, start].append((seq, ts, temperature))
    return {k: (min(rows)[1], min(t for _, _, t in rows), len(rows)) for k, rows in found.items()}


@pytest.mark.parametrize("size, slide", [(15, 5), (15, 10), (7, 3), (15, 15), (10, 25)])
def test_windows_equal_a_plain_model(spark, size, slide):
    readings = [(i * 7 % 101, f"s{i % 3}", i * i % 97 - 40, float(i * 5 % 23)) for i in range(101)]
    out = event_windows_first_min(spark.createDataFrame(readings, SCHEMA), size, slide).collect()
    assert all((r.window_end - r.window_start).total_seconds() == size for r in out)
    got = {(r.id, int(r.window_start.timestamp())): (r.ts, r.temperature, r.cnt) for r in out}
    assert len(got) == len(out) and got == windows_of(readings, size, slide)


def test_overlapping_windows_before_the_first_bigint_stay_apart(spark):
    # a made-up clock at the lowest BIGINT: all three windows of the reading start before it
    df = spark.createDataFrame([(1, "s", -(1 << 63), 1.0)], SCHEMA)
    assert [r.cnt for r in event_windows_first_min(df, 15, 5).collect()] == [1, 1, 1]


def plan_nodes(node):
    yield node
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        yield from plan_nodes(node.executedPlan())
    elif kind.endswith("QueryStageExec"):
        yield from plan_nodes(node.plan())
    for i in range(node.children().size()):
        yield from plan_nodes(node.children().apply(i))


def test_no_aggregate_holds_more_groups_than_there_are_readings(spark):
    df = spark.range(3000).selectExpr("id AS seq", "concat('s', id % 10) AS id", "id * 20 AS ts", "1.0D AS temperature")
    windows = event_windows_first_min(df, 15, 5)
    assert len(windows.collect()) == 9000
    nodes = plan_nodes(windows._jdf.queryExecution().executedPlan())
    groups = [n.metrics().apply("numOutputRows").value() for n in nodes if n.nodeName() == "HashAggregate"]
    assert groups and max(groups) <= 3000, groups
