"""Current-state user table kept from the user change stream by per-batch upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import ms_to_ts
from ..operators.latest import latest_by
from ..plans import retail
from ..session import run_folder
from ..sources.keyed import KeyedTable
from ..sources.streams import table_stream
from .runner import drain

STATE = ["ts_ms", "partition", "offset", "deleted", "email", "country", "created_us"]
USERS = "user_id string, ts_ms long, partition int, offset long, deleted boolean, email string, country string, created_us long"


def user_changes(batch: DataFrame) -> DataFrame:
    ch = retail.cdc_changes(batch, "cdc.shop.users")
    return ch.select(F.col("any_user_id").alias("user_id"), "ts_ms", "partition", "offset",
                     F.col("op").eqNullSafe("d").alias("deleted"), "email", "country",
                     F.col("created_at").try_cast("bigint").alias("created_us")).filter(F.col("user_id").isNotNull())


def user_table(spark: SparkSession, root: str, buckets: int = 64) -> KeyedTable:
    return KeyedTable(spark, root, ["user_id"], USERS, buckets)


def user_upsert(table: KeyedTable):
    """foreachBatch function: newest change per user wins across all batches.

    Deletes are kept as tombstones in the state table so that an older change
    arriving in a later batch cannot bring a deleted user back. Only the
    buckets of users in the batch are read and rewritten.
    """
    def upsert(batch: DataFrame, epoch_id: int) -> None:
        table.merge(user_changes(batch), epoch_id,
                    lambda rows: latest_by(rows, ["user_id"], ["ts_ms", "partition", "offset"], payload=STATE))
    return upsert


def current_view(state: DataFrame) -> DataFrame:
    return state.filter(~F.col("deleted")).select(
        "user_id", "email", "country", F.timestamp_micros("created_us").alias("created_at"),
        ms_to_ts("ts_ms").alias("updated_at"))


def customer_current_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = run_folder(spark, "customer_current")
    table = user_table(spark, f"{root}/table")
    raw = table_stream(spark, base_dir, "retail_messages").filter(F.col("topic") == "cdc.shop.users")
    q = (raw.writeStream.foreachBatch(user_upsert(table)).option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    drain(q)
    return current_view(table.read())
