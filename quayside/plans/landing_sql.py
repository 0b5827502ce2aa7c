"""DuckDB reference SQL for the row-feed landing jobs."""

_INT64_OK = "TRY_CAST(json_extract_string(msg_value, '$.{c}') AS BIGINT) IS NOT NULL"

# Valid, copy-free landing records with their typed columns.
_LANDING = f"""
l_rec AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, arrival_ts, msg_value FROM landing_msgs
),
l_obj AS (
  SELECT *, json_type(j, '$.col_0') AS k0, json_type(j, '$.col_1') AS k1,
         json_type(j, '$.col_2') AS k2, json_type(j, '$.col_3') AS k3,
         json_type(j, '$.col_4') AS k4
  FROM (SELECT *, CASE WHEN json_valid(msg_value)
                           AND NOT regexp_matches(msg_value, ',[ \\t\\r\\n]*[}}\\]]')
                      THEN msg_value END AS j FROM l_rec) v
  WHERE json_type(j) = 'OBJECT'
),
landed AS (
  SELECT kafka_partition, kafka_offset,
         CASE WHEN k0 = 'VARCHAR' THEN json_extract_string(msg_value, '$.col_0') END AS col_0,
         CASE WHEN k1 IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract_string(msg_value, '$.col_1') AS INTEGER) END AS col_1,
         CASE WHEN k2 IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract_string(msg_value, '$.col_2') AS BIGINT) END AS col_2,
         CASE WHEN k3 IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(CAST(json_extract_string(msg_value, '$.col_3') AS DOUBLE) AS FLOAT) END AS col_3,
         CASE WHEN k4 IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(msg_value, '$.col_4') AS DOUBLE) END AS col_4
  FROM l_obj
  WHERE coalesce(k0, 'NULL') IN ('NULL', 'VARCHAR')
    AND (k0 IS DISTINCT FROM 'VARCHAR' OR length(json_extract_string(msg_value, '$.col_0')) <= 1000)
    AND (coalesce(k1, 'NULL') = 'NULL'
         OR (k1 IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract_string(msg_value, '$.col_1') AS INTEGER) IS NOT NULL))
    AND (coalesce(k2, 'NULL') = 'NULL'
         OR (k2 IN ('BIGINT', 'UBIGINT') AND {_INT64_OK.format(c="col_2")}))
    AND coalesce(k3, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
    AND coalesce(k4, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
)"""

LANDED_ROWS_SQL = f"WITH {_LANDING} SELECT * FROM landed"

QUARANTINE_LANDING_SQL = f"""WITH {_LANDING}
SELECT kafka_partition, kafka_offset, arrival_ts, msg_value FROM l_rec r
WHERE NOT EXISTS (SELECT 1 FROM landed l
                  WHERE l.kafka_partition = r.kafka_partition AND l.kafka_offset = r.kafka_offset)"""

SCAN_TARGET_COLUMNS_SQL = f"""WITH {_LANDING}
SELECT col_0 AS c0, CAST(col_1 AS VARCHAR) AS c1, CAST(col_2 AS VARCHAR) AS c2 FROM landed"""

SQL = {
}
