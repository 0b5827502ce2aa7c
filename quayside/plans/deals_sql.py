"""DuckDB reference SQL for the deal jobs."""

# Valid, copy-free deals with their typed fields (the parse_deals result).
# Fields are split at every '|' and trailing empty fields dropped.
_DEALS = """
d_rec AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, arrival_ts, msg_value FROM deal_msgs
),
d_split AS (
  SELECT *, to_timestamp((epoch_us(arrival_ts) // 10000000 + 1) * 10) AS tick,
         CASE WHEN msg_value = '' THEN ['']
              WHEN regexp_replace(msg_value, '\\|+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(msg_value, '\\|+$', ''), '|') END AS f
  FROM d_rec WHERE msg_value IS NOT NULL
),
d_valid AS (
  SELECT * FROM d_split
  WHERE len(f) >= 14
    AND regexp_full_match(f[6], '[\\x00-\\x20]*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)[\\x00-\\x20]*')
    AND regexp_full_match(replace(f[7], ',', ''), '[\\x00-\\x20]*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)[\\x00-\\x20]*')
),
deals AS (
  SELECT kafka_partition, kafka_offset, tick, f[1] AS year_month, f[2] AS reg_cd, f[3] AS reg_nm,
         f[4] AS dong_nm, f[5] AS apart,
         CAST(CAST(trim(f[6], chr(32) || chr(9) || chr(10) || chr(13)) AS DOUBLE) AS FLOAT) AS space,
         CAST(CAST(trim(replace(f[7], ',', ''), chr(32) || chr(9) || chr(10) || chr(13)) AS DOUBLE) AS FLOAT) AS price,
         f[8] AS built_year, f[9] AS year, f[10] AS month, f[11] AS day, f[12] AS land_num,
         f[13] AS reg_cd2, f[14] AS floor
  FROM d_valid
),
banded AS (
  SELECT *, CASE WHEN CAST(space AS DOUBLE) < 66.12 THEN 10 WHEN CAST(space AS DOUBLE) < 99.17 THEN 20
                 WHEN CAST(space AS DOUBLE) < 132.23 THEN 30 ELSE 40 END AS area
  FROM deals
)"""

PARSE_DEALS_SQL = f"""WITH {_DEALS}
SELECT kafka_partition, kafka_offset, year_month, reg_cd, reg_nm, dong_nm, apart, space, price,
       built_year, year, month, day, land_num, reg_cd2, floor FROM deals"""

BAND_DEALS_SQL = f"WITH {_DEALS} SELECT kafka_partition, kafka_offset, space, area FROM banded"

DEALS_SPACE_RANGE_SQL = f"""WITH {_DEALS}
SELECT kafka_partition, kafka_offset, year_month, reg_nm, space, price FROM deals
WHERE CAST(space AS DOUBLE) >= 80 AND CAST(space AS DOUBLE) < 100"""

_SUMMARY = """count(*) AS count, round(avg(CAST(price AS DOUBLE)), 2) AS avg_price,
       min(price) AS min_price, max(price) AS max_price"""

SALES_BY_BAND_SQL = f"""WITH {_DEALS}
SELECT tick, year_month, reg_cd, reg_nm, area, {_SUMMARY}
FROM banded GROUP BY tick, year_month, reg_cd, reg_nm, area"""

SALES_BY_BAND_TOTAL_SQL = f"""WITH {_DEALS}
SELECT year_month, reg_cd, reg_nm, area, {_SUMMARY}
FROM banded GROUP BY year_month, reg_cd, reg_nm, area"""

QUARANTINE_DEALS_SQL = f"""WITH {_DEALS}
SELECT kafka_partition, kafka_offset, arrival_ts, msg_value FROM d_rec r
WHERE NOT EXISTS (SELECT 1 FROM deals d
                  WHERE d.kafka_partition = r.kafka_partition AND d.kafka_offset = r.kafka_offset)"""

DESCRIBE_DEAL_RECORDS_SQL = """
SELECT kafka_partition, kafka_offset,
       'ConsumerRecord(topic = ' || coalesce(topic, 'null') || ', partition = ' || kafka_partition ||
       ', offset = ' || kafka_offset || ', ' ||
       CASE WHEN ts_type = 1 THEN 'LogAppendTime' ELSE 'CreateTime' END || ' = ' ||
       (epoch_us(arrival_ts) // 1000) || ', key = ' || coalesce(msg_key, 'null') ||
       ', value = ' || coalesce(msg_value, 'null') || ')' AS line
FROM (SELECT DISTINCT * FROM deal_msgs)
WHERE msg_value IS DISTINCT FROM '{}'"""

DEAL_PRICE_PER_AREA_SQL = f"""WITH {_DEALS},
rated AS (SELECT *, CAST(price AS DOUBLE) / CAST(space AS DOUBLE) AS ppa FROM banded WHERE space > 0)
SELECT year_month, reg_cd, reg_nm, area, count(*) AS deals, round(avg(ppa), 2) AS avg_price_per_m2,
       round(min(ppa), 2) AS min_price_per_m2, round(max(ppa), 2) AS max_price_per_m2
FROM rated GROUP BY year_month, reg_cd, reg_nm, area"""

SQL = {
    "parse_deals": PARSE_DEALS_SQL,
    "band_deals": BAND_DEALS_SQL,
    "deals_space_range": DEALS_SPACE_RANGE_SQL,
    "quarantine_deals": QUARANTINE_DEALS_SQL,
    "describe_deal_records": DESCRIBE_DEAL_RECORDS_SQL,
}
