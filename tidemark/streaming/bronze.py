"""Bronze ingest of the retail topics as streams.

Every message is kept once, however late it comes: a batch drops its own
repeats (same topic, partition, offset) and what the table already holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources import wire
from ..sources.streams import table_stream
from ..sources.tables import RETAIL_MESSAGES
from .runner import check_checkpoint, drain, path_exists

MESSAGE_ID = ["topic", "partition", "offset"]
BRONZE_COLUMNS = ["event_source", "event_time", "schema_id", "payload_size", "json_payload", "partition",
                  "offset", "valid"]
# Topics carried by the raw retail table.
RETAIL_TOPICS = ["orders.v1", "payments.v1", "shipments.v1", "inventory-changes.v1", "customer-interactions.v1",
                 "cdc.shop.users", "cdc.shop.customer_segments", "cdc.shop.products", "cdc.shop.suppliers",
                 "cdc.shop.warehouses", "cdc.shop.warehouse_inventory"]
STORED_ID = ["event_source", "partition", "offset"]
# Size of the files that a batch reads, so that the number of batches follows the data and not how many files hold it.
BATCH_BYTES = 128 << 20


def append_new(table: str):
    """foreachBatch function appending the messages of a batch that the table doesn't hold yet.

    Lateness plays no part, and a batch that runs again after a failure adds
    nothing twice. Only keys in the batch's range of offsets are read back.
    """
    def append(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()  # the source is read once for the range and the rows
        rows = wire.bronze_columns(batch.dropDuplicates(MESSAGE_ID))
        if path_exists(spark, table):
            low, high = batch.agg(F.min("offset"), F.max("offset")).first()
            stored = read_bronze(spark, table).filter(F.col("offset").between(low, high))
            rows = rows.join(stored.select(*STORED_ID), STORED_ID, "left_anti").select(*BRONZE_COLUMNS)
        rows.write.mode("append").partitionBy("event_source").parquet(table)
        batch.unpersist()
    return append


def start_bronze(raw: DataFrame, table: str, checkpoint: str, name: str | None = None):
    """Append the bronze rows of a raw message stream to ``table``, partitioned by event_source."""
    w = raw.writeStream.foreachBatch(append_new(table)).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    return w.start()


def read_bronze(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a bronze table, which has no files yet if its stream met no message."""
    schema = wire.bronze_columns(spark.createDataFrame([], RETAIL_MESSAGES)).schema
    return spark.read.schema(schema).parquet(table).select(*BRONZE_COLUMNS)


def ingest_retail(spark: SparkSession, base_dir: str, table: str, checkpoint: str,
                  max_bytes_per_trigger: int = BATCH_BYTES, starting: str = "earliest"):
    """Run the bronze ingest of all topics until the source is drained; return the batch report."""
    check_checkpoint(spark, checkpoint, starting)
    raw = table_stream(spark, base_dir, "retail_messages", max_bytes_per_trigger)
    return drain(start_bronze(raw, table, checkpoint, "bronze_retail"))


@dataclass(frozen=True)
class StreamSpec:
    """One configured topic stream: its own table, checkpoint, batch cap and start."""
    topic: str
    table: str
    checkpoint: str
    max_bytes_per_trigger: int = BATCH_BYTES
    starting: str = "earliest"


def fleet_specs(root: str, topics=RETAIL_TOPICS) -> list[StreamSpec]:
    """Default configuration: every topic into ``<root>/<topic>`` with its own checkpoint."""
    return [StreamSpec(t, f"{root}/tables/{t}", f"{root}/checkpoints/{t}") for t in topics]


def run_fleet(spark: SparkSession, base_dir: str, specs: list[StreamSpec]) -> dict[str, list[dict]]:
    """Start one stream per configured topic, let all drain, return each stream's batch report."""
    queries = []
    for spec in specs:
        check_checkpoint(spark, spec.checkpoint, spec.starting)
        raw = table_stream(spark, base_dir, "retail_messages", spec.max_bytes_per_trigger)
        raw = raw.filter(F.col("topic") == F.lit(spec.topic))
        queries.append((spec, start_bronze(raw, spec.table, spec.checkpoint,
                                           f"bronze_{spec.topic.replace('.', '_').replace('-', '_')}")))
    return {spec.topic: drain(q) for spec, q in queries}


# --------------------------------------------------------------------------- job entry points

def bronze_ingest_retail_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = run_folder(spark, "bronze_retail")
    ingest_retail(spark, base_dir, f"{root}/table", f"{root}/checkpoint")
    return read_bronze(spark, f"{root}/table")


def bronze_stream_fleet_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = run_folder(spark, "bronze_fleet")
    specs = fleet_specs(root)
    run_fleet(spark, base_dir, specs)
    out = None
    for spec in specs:
        if not path_exists(spark, spec.table):
            continue
        t = read_bronze(spark, spec.table)
        out = t if out is None else out.unionByName(t)
    return out
