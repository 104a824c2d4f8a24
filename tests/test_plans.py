"""Physical plans: pushed filters, pruned columns, bounded broadcasts, no Python UDFs."""

from __future__ import annotations

import pytest

from celltrace.plans import analytics as A
from celltrace.plans.publishing import position_means
from celltrace.sources.files import read_table
from tables import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", ["mean_position", "latest_per_phone", "keep_first", "collect_positions",
                                  "message_quality_report", "tick_frames_records", "tick_frames_records_sharded",
                                  "decode_messages", "tile_id_check"])
def test_no_python_in_plans(spark, capsys, name):
    plan = plan_of(getattr(A, name)(spark, tables_dir()), capsys)
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_tick_filter_reaches_the_scan(spark, capsys):
    plan = plan_of(A.at_tick(spark, tables_dir()), capsys)
    assert "PushedFilters: [IsNotNull(t), EqualTo(t,720)]" in plan


def test_flagship_reads_only_the_payload(spark, capsys):
    plan = plan_of(position_means(read_table(spark, tables_dir(), "feed_messages")), capsys)
    assert "ReadSchema: struct<value:string>" in plan
    assert "partial_avg" in plan


def test_clock_join_is_a_broadcast(spark, capsys):
    plan = plan_of(A.attach_timestamps(spark, tables_dir()), capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_latest_row_combines_before_the_shuffle(spark, capsys):
    plan = plan_of(A.latest_per_phone(spark, tables_dir()), capsys)
    tree = plan.split("\n\n")[0]
    # The partial aggregate sits below (after, in the printed tree) the exchange.
    assert "partial_max" in plan and tree.index("Exchange") < tree.rindex("SortAggregate")
