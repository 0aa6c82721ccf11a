"""Live reorder alerts: one each time a further lot of a product has been sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowsmith.operators.windows import running_sum
from rowsmith.streaming.purchases import replay_purchases, start_new_lines
from rowsmith.streaming.tables import Totals, read_appended, write_batch

REORDER_UNITS = 500


def start_reorder_alerts(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, reorder_units: int = REORDER_UNITS) -> StreamingQuery:
    """Append to ``<path>/alerts`` every sale with which a product's units reach a further multiple of
    ``reorder_units``: the running total and how many multiples it reached.

    Sales count in the order of their arrival, then of their line_id; a file read later counts behind
    all earlier ones. Units so far are kept in ``<path>/units``. A micro-batch that is replayed starts
    from the units of the one before it and replaces its own alerts, so each comes once.
    """
    units = Totals(f"{path}/units", "product_id", [F.sum("units").cast("bigint").alias("units")])

    def alert(lines: DataFrame, batch_id: int) -> None:
        sold = lines.where("reason is null").select("line_id", "product_id", "received_at", "quantity")
        hour = F.floor(F.unix_seconds("received_at") / 3600)
        summed = running_sum(sold, "product_id", ["received_at", "line_id"], "quantity", "in_batch", hour)
        earlier = units.before(lines.sparkSession, batch_id)
        if earlier is not None:
            summed = summed.join(earlier, "product_id", "left")
        else:
            summed = summed.withColumn("units", F.lit(0))
        total = (F.coalesce("units", F.lit(0)) + F.col("in_batch")).cast("bigint")
        reached = summed.withColumn("total_units", total).withColumn("reorders", F.expr(f"total_units div {reorder_units} - (total_units - quantity) div {reorder_units}"))
        write_batch(reached.where("reorders > 0").select("line_id", "product_id", "received_at", "total_units", "reorders"), f"{path}/alerts", batch_id)
        units.add(sold.select("product_id", F.col("quantity").alias("units")), batch_id)

    return start_new_lines(stream, f"{path}/seen", checkpoint, trigger, alert)


def reorder_alerts_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All alerts of the stored log, replayed as a stream with a stop in between."""
    return read_appended(spark, f"{replay_purchases(spark, data_dir, start_reorder_alerts)}/alerts")
