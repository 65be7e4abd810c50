"""Stream sources over Parquet files.

The production feeds are message topics; the same jobs read a folder of
Parquet files as a stream here. The per-trigger cap counts files or their bytes
(the file-source counterparts of a per-batch offset cap). Every batch has a fixed
cost, so a table of many small files should be capped by bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import use_utc
from .tables import SCHEMAS, table_path


def table_stream(spark: SparkSession, base_dir: str, name: str, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream of table ``name`` stored as ``<base_dir>/<name>.parquet``, one file or a folder of part files (explicit schema).

    Part files are in no order of arrival, so only streams that give the same
    result for every order should set a cap.
    """
    path = table_path(base_dir, name)
    if _is_folder(spark, path):
        return folder_stream(spark, path, SCHEMAS[name], None, max_bytes_per_trigger)
    use_utc(spark)
    return spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def _is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(p) and files.getFileStatus(p).isDirectory()


def folder_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = 1,
                  max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream of every Parquet file landing in ``path``, capped by files or by bytes; without a cap, all files there are one batch."""
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(path)
