"""Apartment deal jobs: parsing, area bands and price summaries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import deals
from quayside.operators import price_index as hedonic
from quayside.operators.records import distinct_records
from quayside.session import fresh_dir
from quayside.sinks.files import write_quarantine
from quayside.sources.messages import read_messages

SUMMARY_KEYS = ["year_month", "reg_cd", "reg_nm"]


def classified_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deals.classify_deals(read_messages(spark, tables_dir, "deal_msgs"))


def valid_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classified_deals(spark, tables_dir).filter(F.col("reason").isNull())


def parse_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid deal records as typed rows of the fourteen named fields."""
    return valid_deals(spark, tables_dir).select(
        "kafka_partition", "kafka_offset", *deals.DEAL_FIELDS
    )


def band_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid deal with its floor-area band."""
    return valid_deals(spark, tables_dir).select(
        "kafka_partition", "kafka_offset", "space", deals.area_band().cast("int").alias("area")
    )


def deals_space_range(
    spark: SparkSession, tables_dir: str, lo: float = 80.0, hi: float = 100.0
) -> DataFrame:
    """Deals with floor area in [lo, hi): month, district, area and price."""
    return deals.in_space_range(valid_deals(spark, tables_dir), lo, hi).select(
        "kafka_partition", "kafka_offset", "year_month", "reg_nm", "space", "price"
    )


def quarantine_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal records that cannot be parsed, written to their own folder and read back."""
    rejected = classified_deals(spark, tables_dir).filter(F.col("reason").isNotNull())
    cols = ["kafka_partition", "kafka_offset", "arrival_ts", "msg_value", "reason"]
    path = write_quarantine(rejected.select(*cols), fresh_dir(spark, "quarantine-deals"))
    return spark.read.parquet(path)


def sales_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price summary per 10-second batch, month, district and area band, sorted.

    Each tick is summarised on its own (the tick is a grouping key). The
    summary, invalid deals and every batch's record count are written to a new
    work folder.
    """
    root = fresh_dir(spark, "sales-by-band")
    summary = run_sales_by_band(spark, tables_dir, f"{root}/summary", f"{root}/quarantine", f"{root}/batch-counts")
    return summary.orderBy("tick", "year_month", "reg_cd", "area")


def sales_by_band_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price summary of all deals by month, district and area band."""
    return deals.band_summary(valid_deals(spark, tables_dir), SUMMARY_KEYS)


def deal_price_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price per square metre of all valid deals by month, district and area band."""
    return deals.price_per_area_summary(valid_deals(spark, tables_dir), SUMMARY_KEYS)


def district_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median price per square metre by district, area band and month, with the change from the month before.

    The trend and the invalid deals are written to a new work folder.
    """
    return _from_valid_deals(spark, tables_dir, "district-price-trend", deals.price_trend)


def price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How prices move from month to month once district, size, age and floor are taken out; the earliest month has 100.

    The index and the invalid deals are written to a new work folder.
    """
    return _from_valid_deals(spark, tables_dir, "price-index", hedonic.price_index)


def _from_valid_deals(spark: SparkSession, tables_dir: str, label: str, report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Parse once, set the invalid deals aside and write the report of the others."""
    root = fresh_dir(spark, label)
    classified = classified_deals(spark, tables_dir).persist()
    try:
        rejected = classified.filter(F.col("reason").isNotNull())
        write_quarantine(rejected.select("kafka_partition", "kafka_offset", "arrival_ts", "msg_value", "reason"), f"{root}/quarantine")
        report(classified.filter(F.col("reason").isNull())).write.parquet(f"{root}/report")
    finally:
        classified.unpersist()
    return spark.read.parquet(f"{root}/report")


def describe_deal_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct deal record rendered as one line with its delivery metadata."""
    return deals.describe_records(distinct_records(read_messages(spark, tables_dir, "deal_msgs")))


def run_sales_by_band(
    spark: SparkSession, tables_dir: str, output_dir: str, quarantine_dir: str, counts_dir: str
) -> DataFrame:
    """The per-batch deal summary as a batch job over the stored feed.

    Writes the sorted summary to ``output_dir``, unparseable deals to
    ``quarantine_dir`` and the record count of every 10-second batch (empty
    batches included) to ``counts_dir``. Deals are parsed once.
    """
    from quayside.operators.counts import counts_with_gaps

    classified = classified_deals(spark, tables_dir).persist()
    try:
        write_quarantine(
            classified.filter(F.col("reason").isNotNull()).select(
                "kafka_partition", "kafka_offset", "arrival_ts", "msg_value", "reason"
            ),
            quarantine_dir,
        )
        counts_with_gaps(classified.select("topic", "tick"), []).write.mode("errorifexists").parquet(counts_dir)
        valid = classified.filter(F.col("reason").isNull())
        summary = deals.band_summary(valid, ["tick", *SUMMARY_KEYS])
        summary.orderBy("tick", "year_month", "reg_cd", "area").write.mode("errorifexists").parquet(output_dir)
    finally:
        classified.unpersist()
    return spark.read.parquet(output_dir)
