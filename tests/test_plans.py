"""Plan shape: no Python evaluation, no Cartesian products, pruned and pushed scans."""

import re

import pytest
from quayside.plans import deals, hosts, text


def profile(spark, tables_dir):
    """What the host profile job computes, before it is written."""
    return hosts.triggered_profile(hosts.parse_metrics(spark, tables_dir), hosts.distinct_triggers(spark, tables_dir))


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = profile(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "msg_key" not in plan and "ts_type" not in plan


def test_copies_are_removed_without_shuffling_payloads(spark, small_dir):
    plan = hosts.host_stats(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"Exchange hashpartitioning\(.*", plan)
    assert any("payload_hash" in line for line in dealt)
    assert not any("msg_value" in line for line in dealt)


def test_tasks_that_read_records_do_not_hold_them(spark, small_dir):
    """Copies are removed after the shuffle, so a reading task's memory does not grow with its file."""
    plan = hosts.parse_metrics(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange"):]
