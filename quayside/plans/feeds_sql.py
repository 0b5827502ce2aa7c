"""DuckDB reference SQL for the feed-monitoring jobs."""

_ALL = """
all_rec AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, arrival_ts FROM (
    SELECT topic, kafka_partition, kafka_offset, arrival_ts FROM metric_msgs UNION ALL
    SELECT topic, kafka_partition, kafka_offset, arrival_ts FROM trigger_msgs UNION ALL
    SELECT topic, kafka_partition, kafka_offset, arrival_ts FROM deal_msgs UNION ALL
    SELECT topic, kafka_partition, kafka_offset, arrival_ts FROM landing_msgs)
),
ticked AS (
  SELECT *, to_timestamp((epoch_us(arrival_ts) // 10000000 + 1) * 10) AS tick FROM all_rec
)"""

TOPIC_BATCH_COUNTS_SQL = f"""WITH {_ALL},
counted AS (SELECT topic, tick, count(*) AS records FROM ticked GROUP BY topic, tick),
bounds AS (SELECT topic, min(tick) AS lo, max(tick) AS hi FROM counted GROUP BY topic),
grid AS (SELECT topic, unnest(generate_series(lo, hi, INTERVAL 10 SECOND)) AS tick FROM bounds)
SELECT g.topic, g.tick, coalesce(c.records, 0)::BIGINT AS records
FROM grid g LEFT JOIN counted c ON c.topic = g.topic AND c.tick = g.tick"""

TOPIC_PARTITION_COUNTS_SQL = f"""WITH {_ALL},
counted AS (SELECT topic, tick, kafka_partition, count(*) AS records FROM ticked
            GROUP BY topic, tick, kafka_partition),
ticks AS (SELECT DISTINCT topic, tick FROM ticked),
parts AS (SELECT DISTINCT topic, kafka_partition FROM ticked)
SELECT t.topic, t.tick, p.kafka_partition, coalesce(c.records, 0)::BIGINT AS records
FROM ticks t JOIN parts p ON p.topic = t.topic
LEFT JOIN counted c ON c.topic = t.topic AND c.tick = t.tick AND c.kafka_partition = p.kafka_partition"""

REPLAYED_RECORDS_SQL = """
SELECT topic, kafka_partition, kafka_offset, count(*) AS deliveries FROM (
  SELECT topic, kafka_partition, kafka_offset FROM metric_msgs UNION ALL
  SELECT topic, kafka_partition, kafka_offset FROM trigger_msgs UNION ALL
  SELECT topic, kafka_partition, kafka_offset FROM deal_msgs UNION ALL
  SELECT topic, kafka_partition, kafka_offset FROM landing_msgs)
GROUP BY topic, kafka_partition, kafka_offset HAVING count(*) > 1"""

LANDING_BATCH_COUNTS_SQL = """
WITH rec AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, arrival_ts FROM landing_msgs),
counted AS (SELECT to_timestamp((epoch_us(arrival_ts) // 5000000 + 1) * 5) AS tick, count(*) AS records
            FROM rec GROUP BY 1),
grid AS (SELECT unnest(generate_series(min(tick), max(tick), INTERVAL 5 SECOND)) AS tick FROM counted)
SELECT g.tick, coalesce(c.records, 0)::BIGINT AS records FROM grid g LEFT JOIN counted c ON c.tick = g.tick"""

ARRIVAL_LATENESS_SQL = """
WITH rec AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, arrival_ts, ts_type FROM (
    SELECT topic, kafka_partition, kafka_offset, arrival_ts, ts_type FROM metric_msgs UNION ALL
    SELECT topic, kafka_partition, kafka_offset, arrival_ts, ts_type FROM trigger_msgs UNION ALL
    SELECT topic, kafka_partition, kafka_offset, arrival_ts, ts_type FROM deal_msgs UNION ALL
    SELECT topic, kafka_partition, kafka_offset, arrival_ts, ts_type FROM landing_msgs)
),
prev AS (
  SELECT *, max(arrival_ts) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
  FROM rec
),
late AS (
  SELECT topic, kafka_partition,
         greatest(0.0, coalesce((epoch_us(p) - epoch_us(arrival_ts)) / 1e6, 0.0)) AS s FROM prev
)
SELECT topic, kafka_partition, count(*) AS records, count(*) FILTER (WHERE s > 0) AS late_records,
       max(s) AS max_late_seconds
FROM late GROUP BY topic, kafka_partition"""

ARRIVAL_LATENESS_SQL = """
WITH rec AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, arrival_ts, ts_type FROM (
    SELECT topic, kafka_partition, kafka_offset, arrival_ts, ts_type FROM metric_msgs UNION ALL
    SELECT topic, kafka_partition, kafka_offset, arrival_ts, ts_type FROM trigger_msgs UNION ALL
    SELECT topic, kafka_partition, kafka_offset, arrival_ts, ts_type FROM deal_msgs UNION ALL
    SELECT topic, kafka_partition, kafka_offset, arrival_ts, ts_type FROM landing_msgs)
),
prev AS (
  SELECT *, max(arrival_ts) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
  FROM rec
),
late AS (
  SELECT topic, kafka_partition,
         greatest(0.0, coalesce((epoch_us(p) - epoch_us(arrival_ts)) / 1e6, 0.0)) AS s FROM prev
)
SELECT topic, kafka_partition, count(*) AS records, count(*) FILTER (WHERE s > 0) AS late_records,
       max(s) AS max_late_seconds
FROM late GROUP BY topic, kafka_partition"""

SQL = {
    "landing_batch_counts": LANDING_BATCH_COUNTS_SQL,
}
