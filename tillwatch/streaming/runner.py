"""Read files as a stream and process each micro-batch with a ``foreachBatch`` handler."""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources import files

# Called with a micro-batch and its batch ID. A failed batch is replayed with the same rows and ID.
BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a stream.

    By default a job processes all available files and then stops, which suits scheduled runs.
    With an ``interval`` such as "1 minute" it keeps running. Files are processed oldest first.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def read_parquet_stream(
    spark: SparkSession, path: str, ddl: str, trigger_config: Pace
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream with the given schema."""
    reader = spark.readStream.schema(ddl)
    if trigger_config.files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    if files.is_file(spark, path):
        # The file source rejects a single file path, but accepts a glob matching only that file.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{file_name}}}")
    return reader.parquet(path)


def run_batches(
    stream_df: DataFrame, handler: BatchHandler, output_path: str, trigger_config: Pace
) -> None:
    """Run ``handler`` on each batch until the query ends, checkpointing under ``output_path``.

    The output tables treat an already written batch ID as a replay. A query with a different
    checkpoint would restart at batch 0 and lose its rows, so the checkpoint metadata is saved
    with the output and any other query is rejected.
    """
    spark = stream_df.sparkSession
    checkpoint_path = f"{output_path}/checkpoint"
    metadata_path = f"{checkpoint_path}/metadata"
    saved_metadata_path = f"{output_path}/stream.json"
    if files.is_file(spark, saved_metadata_path) and not (
        files.is_file(spark, metadata_path)
        and files.read_text(spark, metadata_path)
        == files.read_text(spark, saved_metadata_path)
    ):
        raise RuntimeError(
            f"{checkpoint_path} is not the checkpoint with which this output was written; "
            "restore it, or start again in a new output folder"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not files.is_file(spark, saved_metadata_path):
            files.create_at_once(
                spark, saved_metadata_path, files.read_text(spark, metadata_path)
            )
        handler(batch_df, batch_id)

    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger_kwargs)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
