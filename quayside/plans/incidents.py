"""Host jobs around triggers: raising them, gathering them into incidents, and what their profiles missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import hosts, incidents
from quayside.plans.hosts import QUARANTINE_COLUMNS, classified_metrics, classified_triggers, distinct_triggers
from quayside.session import fresh_dir
from quayside.sinks.files import write_json_lines, write_quarantine


def raise_triggers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks at which a host departs from its last 1,200 seconds; trigger messages and invalid records go to a new work folder."""
    root = fresh_dir(spark, "raise-triggers")
    return run_raise_triggers(spark, tables_dir, f"{root}/raised", f"{root}/messages", f"{root}/quarantine")


def run_raise_triggers(spark: SparkSession, tables_dir: str, output_dir: str, messages_dir: str, quarantine_dir: str) -> DataFrame:
    """Write the departures to ``output_dir`` and a JSON trigger message for each to ``messages_dir``."""
    metrics = classified_metrics(spark, tables_dir, payload=True).persist()
    try:
        write_quarantine(metrics.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS), quarantine_dir)
        incidents.outlying_ticks(hosts.metric_readings(metrics)).write.parquet(output_dir)
    finally:
        metrics.unpersist()
    raised = spark.read.parquet(output_dir)
    write_json_lines(incidents.trigger_messages(raised), messages_dir)
    return raised


def host_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report per incident: the host's triggers, and its readings before and during them. Invalid records go to a new work folder."""
    root = fresh_dir(spark, "host-incidents")
    return run_host_incidents(spark, tables_dir, f"{root}/incidents", f"{root}/quarantine")


def run_host_incidents(spark: SparkSession, tables_dir: str, output_dir: str, quarantine_dir: str) -> DataFrame:
    """Write the incident reports to ``output_dir``."""
    metrics = classified_metrics(spark, tables_dir, payload=True).persist()
    triggers = classified_triggers(spark, tables_dir, payload=True).persist()
    found = incidents.trigger_incidents(hosts.trigger_pairs(triggers.filter(F.col("reason").isNull()))).persist()
    counted = incidents.incident_readings(hosts.metric_readings(metrics), found).persist()
    try:
        rejected = (feed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS) for feed in (metrics, triggers))
        write_quarantine(next(rejected).unionByName(next(rejected)), quarantine_dir)
        incidents.compare_incidents(counted, found).write.parquet(output_dir)
    finally:
        for kept in (counted, found, metrics, triggers):
            kept.unpersist()
    return spark.read.parquet(output_dir)


def host_profile_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that came after the profiles of their trigger tick, and how long a job would have had to wait for them."""
    return incidents.late_readings(classified_metrics(spark, tables_dir), distinct_triggers(spark, tables_dir))
