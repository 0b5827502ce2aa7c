"""Host metric jobs: readings, triggers, look-back profiles and feed-wide stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators import history, hosts, stats
from quayside.session import fresh_dir
from quayside.sinks.files import write_json_lines, write_quarantine
from quayside.sources.messages import read_messages

QUARANTINE_COLUMNS = ["kafka_partition", "kafka_offset", "arrival_ts", "msg_value", "reason"]


def classified_metrics(spark: SparkSession, tables_dir: str, payload: bool = False) -> DataFrame:
    return hosts.classify_metrics(read_messages(spark, tables_dir, "metric_msgs"), payload=payload)


def classified_triggers(spark: SparkSession, tables_dir: str, payload: bool = False) -> DataFrame:
    return hosts.classify_triggers(read_messages(spark, tables_dir, "trigger_msgs"), payload=payload)


def parse_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per reading of every valid metric record."""
    return hosts.metric_readings(classified_metrics(spark, tables_dir))


def parse_triggers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per valid trigger record: the host it names and its tick."""
    valid = classified_triggers(spark, tables_dir).filter(F.col("reason").isNull())
    return valid.select("kafka_partition", "kafka_offset", "tick", "host")


def distinct_triggers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (tick, host) pairs asking for a profile, with how many records asked."""
    valid = classified_triggers(spark, tables_dir).filter(F.col("reason").isNull())
    return hosts.trigger_pairs(valid)


def _quarantine(classified: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    rejected = classified.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    path = write_quarantine(rejected, fresh_dir(spark, label))
    return spark.read.parquet(path)


def quarantine_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric records that cannot be parsed, written to their own folder and read back."""
    return _quarantine(classified_metrics(spark, tables_dir, payload=True), spark, "quarantine-metrics")


def quarantine_triggers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trigger records naming no readable host, written to their own folder and read back."""
    return _quarantine(classified_triggers(spark, tables_dir, payload=True), spark, "quarantine-triggers")


def triggered_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose host was named by a trigger in the same 10-second batch."""
    pairs = distinct_triggers(spark, tables_dir)
    return hosts.same_tick_readings(parse_metrics(spark, tables_dir), pairs)


def triggered_lookback_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading each distinct trigger pair selects from the last 1,200 seconds."""
    return hosts.lookback_rows(
        parse_metrics(spark, tables_dir), distinct_triggers(spark, tables_dir)
    )


def triggered_profile(readings: DataFrame, pairs: DataFrame, lookback_seconds: int = hosts.LOOKBACK_SECONDS) -> DataFrame:
    """Twelve statistics per (trigger tick, host) over the host's look-back window."""
    return hosts.lookback_profiles(readings, pairs, lookback_seconds)


def host_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile of every triggered host; the profiles and the invalid records are written to a new work folder."""
    root = fresh_dir(spark, "host-profile")
    return run_host_profile(spark, tables_dir, f"{root}/profiles", f"{root}/quarantine")


def profile_json(profile: DataFrame) -> DataFrame:
    """Each profile row as one JSON object; NULL fields are left out."""
    value = F.to_json(
        F.struct(*[F.col(c) for c in profile.columns]),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'"},
    )
    return profile.select("tick", "host", value.alias("value"))


def host_profile_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host profile rows as JSON lines, written to a new folder and returned with their keys."""
    out = profile_json(host_profile(spark, tables_dir))
    staged = fresh_dir(spark, "host-profile-json")
    out.write.parquet(staged)
    result = spark.read.parquet(staged)
    write_json_lines(result, fresh_dir(spark, "host-profile-jsonl"))
    return result


def host_window_counts(spark: SparkSession, tables_dir: str, length_seconds: int = 1200) -> DataFrame:
    """Readings and records per host in sliding windows that end every tick."""
    valid = classified_metrics(spark, tables_dir).filter(F.col("reason").isNull())
    return windowed_counts(valid, length_seconds)


def windowed_counts(valid: DataFrame, length_seconds: int = 1200) -> DataFrame:
    """Sliding-window counts of readings and records per host, by a sweep over ticks.

    Each (host, tick) adds its counts at the tick and removes them one window
    length later; a running sum per host over those change points gives every
    window's counts, and only runs with readings are expanded into window
    ends. Work grows with the output and with the number of (host, tick)
    pairs, never with readings times windows. The per-host running sum sees
    one row per change point, which is bounded by the time span, not by the
    data volume, even for the hottest host.
    """
    n_items = F.size("items")
    per_tick = valid.groupBy("host", "tick").agg(
        F.sum(n_items).alias("readings"), F.count_if(n_items > 0).alias("records")
    ).filter(F.col("readings") > 0)
    shift = F.expr(f"INTERVAL {length_seconds} SECONDS")
    changes = per_tick.select(
        "host",
        F.explode(
            F.array(
                F.struct(F.col("tick").alias("w"), F.col("readings").alias("dr"), F.col("records").alias("dc")),
                F.struct((F.col("tick") + shift).alias("w"), (-F.col("readings")).alias("dr"), (-F.col("records")).alias("dc")),
            )
        ).alias("e"),
    ).groupBy("host", F.col("e.w").alias("w")).agg(F.sum("e.dr").alias("dr"), F.sum("e.dc").alias("dc"))
    order = Window.partitionBy("host").orderBy("w")
    running = changes.select(
        "host",
        "w",
        F.sum("dr").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("readings"),
        F.sum("dc").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("records"),
        F.lead("w").over(order).alias("next_w"),
    ).filter(F.col("readings") > 0)
    step = F.expr(f"INTERVAL {hosts.TICK_SECONDS} SECONDS")
    return running.select(
        F.explode(F.sequence("w", F.col("next_w") - step, step)).alias("window_end"),
        "host",
        F.col("readings").cast("bigint").alias("readings"),
        F.col("records").cast("bigint").alias("records"),
    )


def host_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, max, min, avg, std and range of every host's readings over the whole feed."""
    return stats.describe_by(parse_metrics(spark, tables_dir), ["host"], "cnt")


def host_quartiles_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact interpolated quartiles of every host's readings."""
    return stats.quartiles_exact_by(parse_metrics(spark, tables_dir), ["host"], "cnt")


def host_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of every host's readings, each an actual reading."""
    return stats.quartiles_approx_by(parse_metrics(spark, tables_dir), ["host"], "cnt")


def host_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly and daily statistics of every host, both from stored hourly summaries; invalid records go to a new work folder."""
    root = fresh_dir(spark, "host-history")
    summaries = write_history(spark, tables_dir, f"{root}/hours", f"{root}/quarantine")
    spans = [history.merged_statistics(summaries, length).withColumn("span", F.lit(name)) for name, length in (("hour", history.HOUR), ("day", history.DAY))]
    columns = ["host", "span", "span_start", "count", "max", "min", "avg", "pa25", "pa50", "pa75"]
    return spans[0].unionByName(spans[1]).select(*columns)


def write_history(spark: SparkSession, tables_dir: str, output_dir: str, quarantine_dir: str) -> DataFrame:
    """Write one summary per host and hour of the metric feed to ``output_dir``."""
    metrics = classified_metrics(spark, tables_dir, payload=True).persist()
    try:
        write_quarantine(metrics.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS), quarantine_dir)
        history.summarise_hours(hosts.metric_readings(metrics)).write.parquet(output_dir)
    finally:
        metrics.unpersist()
    return spark.read.parquet(output_dir)


def metric_json_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading as a compact JSON object ``{"host":...,"cnt":...}``."""
    readings = parse_metrics(spark, tables_dir)
    return readings.select(
        "kafka_partition",
        "kafka_offset",
        "pos",
        F.to_json(F.struct("host", "cnt")).alias("json_text"),
    )


def publish_triggers_rows(valid_triggers: DataFrame) -> DataFrame:
    """Keyless JSON messages ``{"message":N,"hosts":"..."}`` for a downstream topic."""
    return valid_triggers.select(
        "kafka_partition",
        "kafka_offset",
        F.lit(None).cast("string").alias("msg_key"),
        F.to_json(F.struct("message", F.col("host").alias("hosts"))).alias("msg_value"),
    )


def publish_triggers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trigger records re-encoded as keyless JSON messages."""
    valid = classified_triggers(spark, tables_dir).filter(F.col("reason").isNull())
    return publish_triggers_rows(valid)


def publish_triggers_to(spark: SparkSession, tables_dir: str, servers: str, topic: str) -> DataFrame:
    """Publish the re-encoded trigger messages to a Kafka topic and return them."""
    from quayside.sinks.kafka import write_kafka

    rows = publish_triggers(spark, tables_dir)
    write_kafka(rows, servers, topic)
    return rows


def run_host_profile(
    spark: SparkSession, tables_dir: str, output_dir: str, quarantine_dir: str
) -> DataFrame:
    """The host profile as a batch job: profiles to ``output_dir``, bad records to ``quarantine_dir``.

    Both feeds are parsed once (the parsed records are persisted for the two
    writes); copies count once and invalid records never stop the job.
    """
    metrics = classified_metrics(spark, tables_dir, payload=True).persist()
    triggers = classified_triggers(spark, tables_dir, payload=True).persist()
    try:
        rejected = metrics.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS).unionByName(
            triggers.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
        )
        write_quarantine(rejected, quarantine_dir)
        pairs = hosts.trigger_pairs(triggers.filter(F.col("reason").isNull()))
        triggered_profile(hosts.metric_readings(metrics), pairs).write.mode("errorifexists").parquet(output_dir)
    finally:
        metrics.unpersist()
        triggers.unpersist()
    return spark.read.parquet(output_dir)
