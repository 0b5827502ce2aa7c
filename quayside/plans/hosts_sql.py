"""DuckDB reference SQL for the host metric jobs, over tables registered as views.

Each statement restates a job's result from its definition, independently
of the Spark code, and serves as that job's test.
"""

# Readings of valid, copy-free metric records (the parse_metrics result).
_READINGS = """
m_rec AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, arrival_ts, msg_value FROM metric_msgs
),
m_obj AS (
  SELECT *, to_timestamp((epoch_us(arrival_ts) // 10000000 + 1) * 10) AS tick,
         CASE WHEN json_valid(msg_value) AND NOT regexp_matches(msg_value, ',[ \\t\\r\\n]*[}\\]]')
              AND json_type(CASE WHEN json_valid(msg_value) THEN msg_value END) = 'OBJECT' THEN msg_value END AS j
  FROM m_rec
),
m_kind AS (
  SELECT *, json_type(j, '$.hosts') AS hk, json_type(j, '$.num') AS nk,
         json_extract_string(j, '$.num') AS num
  FROM m_obj WHERE j IS NOT NULL
),
m_items AS (
  SELECT *, CASE WHEN num = '' THEN ['']
                 WHEN regexp_replace(num, ',+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(num, ',+$', ''), ',') END AS items
  FROM m_kind
  WHERE hk IN ('VARCHAR', 'NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AND nk = 'VARCHAR'
),
m_valid AS (
  SELECT * FROM m_items
  WHERE len(list_filter(items, lambda x: NOT coalesce(regexp_full_match(x, '[+-]?[0-9]+')
                                              AND TRY_CAST(x AS BIGINT) IS NOT NULL, false))) = 0
),
m_pos AS (
  SELECT *, unnest(generate_series(1, len(items))) AS i FROM m_valid
),
readings AS (
  SELECT kafka_partition, kafka_offset, CAST(i AS INTEGER) AS pos, tick,
         CASE WHEN hk = 'NULL' THEN NULL ELSE json_extract_string(j, '$.hosts') END AS host,
         CAST(items[i] AS BIGINT) AS cnt
  FROM m_pos
)"""

# Valid, copy-free trigger records (the parse_triggers result).
_TRIGGERS = """
t_rec AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, arrival_ts, msg_value FROM trigger_msgs
),
t_obj AS (
  SELECT *, to_timestamp((epoch_us(arrival_ts) // 10000000 + 1) * 10) AS tick,
         CASE WHEN json_valid(msg_value) AND NOT regexp_matches(msg_value, ',[ \\t\\r\\n]*[}\\]]')
              AND json_type(CASE WHEN json_valid(msg_value) THEN msg_value END) = 'OBJECT' THEN msg_value END AS j
  FROM t_rec
),
triggers AS (
  SELECT kafka_partition, kafka_offset, tick,
         CASE WHEN json_type(j, '$.hosts') = 'NULL' THEN NULL
              ELSE json_extract_string(j, '$.hosts') END AS host,
         json_type(j, '$.message') AS mk, json_extract_string(j, '$.message') AS message
  FROM t_obj
  WHERE j IS NOT NULL AND json_type(j, '$.hosts') IN ('VARCHAR', 'NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
)"""

_PAIRS = """
pairs AS (SELECT DISTINCT tick, host FROM triggers),
lookback AS (
  SELECT p.tick AS trigger_tick, r.host, r.kafka_partition, r.kafka_offset, r.pos,
         r.tick AS reading_tick, r.cnt
  FROM pairs p JOIN readings r
    ON r.host IS NOT DISTINCT FROM p.host
   AND r.tick > p.tick - INTERVAL 1200 SECOND AND r.tick <= p.tick
)"""

PARSE_METRICS_SQL = f"WITH {_READINGS} SELECT * FROM readings"

PARSE_TRIGGERS_SQL = f"WITH {_TRIGGERS} SELECT kafka_partition, kafka_offset, tick, host FROM triggers"

DISTINCT_TRIGGERS_SQL = f"""WITH {_TRIGGERS}
SELECT tick, host, count(*) AS n_triggers FROM triggers GROUP BY tick, host"""

TRIGGERED_METRICS_SQL = f"""WITH {_READINGS}, {_TRIGGERS}
SELECT r.* FROM readings r
WHERE EXISTS (SELECT 1 FROM triggers t WHERE t.tick = r.tick AND t.host IS NOT DISTINCT FROM r.host)"""

TRIGGERED_LOOKBACK_ROWS_SQL = f"WITH {_READINGS}, {_TRIGGERS}, {_PAIRS} SELECT * FROM lookback"


def _profile_select(group: str, value: str = "cnt") -> str:
    disc = ", ".join(
        f"list_sort(list({value}))[CAST(greatest(ceil({q} * count({value})), 1) AS BIGINT)] AS pa{n}"
        for q, n in [(0.25, 25), (0.5, 50), (0.75, 75)]
    )
    cont = ", ".join(
        f"quantile_cont({value}, {q}) AS p{n}" for q, n in [(0.25, 25), (0.5, 50), (0.75, 75)]
    )
    return (
        f"count({value}) AS count, max({value}) AS max, min({value}) AS min, "
        f"avg({value}) AS avg, stddev_samp({value}) AS std, max({value}) - min({value}) AS range, "
        f"{disc}, {cont}"
    )


HOST_PROFILE_SQL = f"""WITH {_READINGS}, {_TRIGGERS}, {_PAIRS}
SELECT trigger_tick AS tick, host, {_profile_select("trigger_tick")}
FROM lookback GROUP BY trigger_tick, host"""

HOST_STATS_SQL = f"""WITH {_READINGS}
SELECT host, count(cnt) AS count, max(cnt) AS max, min(cnt) AS min, avg(cnt) AS avg,
       stddev_samp(cnt) AS std, max(cnt) - min(cnt) AS range
FROM readings GROUP BY host"""

HOST_QUARTILES_EXACT_SQL = f"""WITH {_READINGS}
SELECT host, count(cnt) AS n, quantile_cont(cnt, 0.25) AS p25, quantile_cont(cnt, 0.5) AS p50,
       quantile_cont(cnt, 0.75) AS p75
FROM readings GROUP BY host"""

HOST_QUARTILES_APPROX_SQL = f"""WITH {_READINGS}
SELECT host, count(cnt) AS n,
       list_sort(list(cnt))[CAST(greatest(ceil(0.25 * count(cnt)), 1) AS BIGINT)] AS pa25,
       list_sort(list(cnt))[CAST(greatest(ceil(0.5 * count(cnt)), 1) AS BIGINT)] AS pa50,
       list_sort(list(cnt))[CAST(greatest(ceil(0.75 * count(cnt)), 1) AS BIGINT)] AS pa75
FROM readings GROUP BY host"""

HOST_WINDOW_COUNTS_SQL = f"""WITH {_READINGS},
per_tick AS (
  SELECT host, tick, count(*) AS readings, count(DISTINCT (kafka_partition, kafka_offset)) AS records
  FROM readings GROUP BY host, tick
),
spread AS (
  SELECT host, tick + to_seconds(10 * k) AS window_end, readings, records
  FROM per_tick, range(0, 120) AS r(k)
)
SELECT window_end, host, sum(readings)::BIGINT AS readings, sum(records)::BIGINT AS records
FROM spread GROUP BY window_end, host"""

METRIC_JSON_ROWS_SQL = f"""WITH {_READINGS}
SELECT kafka_partition, kafka_offset, pos,
       CASE WHEN host IS NULL THEN '{{"cnt":' || cnt || '}}'
            ELSE '{{"host":' || to_json(host) || ',"cnt":' || cnt || '}}' END AS json_text
FROM readings"""

PUBLISH_TRIGGERS_SQL = f"""WITH {_TRIGGERS}
SELECT kafka_partition, kafka_offset, CAST(NULL AS VARCHAR) AS msg_key,
       '{{' || concat_ws(',',
          CASE WHEN mk = 'BIGINT' OR (mk = 'UBIGINT' AND TRY_CAST(message AS BIGINT) IS NOT NULL)
               THEN '"message":' || message END,
          CASE WHEN host IS NOT NULL THEN '"hosts":' || to_json(host) END) || '}}' AS msg_value
FROM triggers"""

_QUARANTINE = """
SELECT kafka_partition, kafka_offset, arrival_ts, msg_value
FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, arrival_ts, msg_value FROM {table}) r
WHERE NOT EXISTS (SELECT 1 FROM {valid} v
                  WHERE v.kafka_partition = r.kafka_partition AND v.kafka_offset = r.kafka_offset)"""

QUARANTINE_METRICS_SQL = f"WITH {_READINGS} " + _QUARANTINE.format(
    table="metric_msgs", valid="m_valid"
)
QUARANTINE_TRIGGERS_SQL = f"WITH {_TRIGGERS} " + _QUARANTINE.format(
    table="trigger_msgs", valid="triggers"
)

SQL = {
    "parse_triggers": PARSE_TRIGGERS_SQL,
    "triggered_metrics": TRIGGERED_METRICS_SQL,
    "metric_json_rows": METRIC_JSON_ROWS_SQL,
    "publish_triggers": PUBLISH_TRIGGERS_SQL,
}
