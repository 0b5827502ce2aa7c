"""The per-batch deal summary as a continuous, restartable job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.operators import deals
from quayside.streaming.common import once, set_aside, start, write_batch

SUMMARY_KEYS = ["tick", "year_month", "reg_cd", "reg_nm"]


def start_sales(records: DataFrame, output_dir: str, quarantine_dir: str, checkpoint: str, lateness: str, **when) -> list[StreamingQuery]:
    """Summarise each 10-second tick of the deal feed once, when it is complete.

    A tick is complete when the feed has records ``lateness`` newer; until
    then Spark keeps its running summary as state. The rows of a micro-batch are
    written sorted below ``output_dir``, invalid deals to ``quarantine_dir``.
    """
    parsed = deals.read_deals(records)
    summary = deals.band_summary(once(parsed, lateness).where("reason_code = 0"), SUMMARY_KEYS)

    def write_summary(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows.orderBy("tick", "year_month", "reg_cd", "area"), output_dir, batch_id)

    return [
        start(summary, write_summary, f"{checkpoint}/summary", name="sales_by_band", **when),
        set_aside(parsed, deals.DEAL_REASONS, quarantine_dir, f"{checkpoint}/quarantine", lateness, **when),
    ]
