"""Shared pieces of the streaming jobs: sources, upsert sinks, restartable runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from workforce.sources.keyed import KeyedTable
from workforce.sources.versions import VersionedTables


def parquet_stream(spark: SparkSession, landing_dir: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files arriving in ``landing_dir`` as a stream of rows."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def upsert_sink(path: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each micro-batch's rows into the keyed table at ``path``.

    A batch that is replayed after a stop writes the same values again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        KeyedTable(batch.sparkSession, path, keys).upsert(batch)

    return write


def overwrite_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that makes the batch the table at ``path`` (for complete-mode results)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        VersionedTables(batch.sparkSession, path).commit(rewrite={"rows": batch})

    return write


def start(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` into ``sink`` with a checkpoint, so a restart resumes without loss or repeats."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        writer = writer.queryName(name)
    return writer.start()
