"""Write tables, JSON and reports. Every writer creates folders and overwrites existing output."""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, split
from pyspark.sql.types import StructType

from tillwatch.functions.formats import JSON_OPTIONS
from tillwatch.sources import files
from tillwatch.workspace import new_work_path

_DOCUMENT_SEPARATOR = "\n\n---\n\n"


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` on success, or ``path`` itself if it is new.

    Existing output stays readable during the write, and is left intact if the write fails. On
    success it is backed up alongside as ``_NAME-ID.replaced``, so a mistyped path cannot lose data.
    """
    if not files.exists(spark, path):
        yield path
        return
    parent, name = posixpath.split(path.rstrip("/"))
    sibling_prefix = posixpath.join(parent, f"_{name}-{uuid.uuid4().hex}")
    yield f"{sibling_prefix}.unfinished"
    files.rename(spark, path, f"{sibling_prefix}.replaced")
    files.rename(spark, f"{sibling_prefix}.unfinished", path)


def write_table(frame: DataFrame, path: str, split_by: Sequence[str] = ()) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back.

    With ``split_by``, rows are rebalanced and partitioned by those columns: a small partition
    gets one file, and a skewed one is split across many tasks.
    """
    output_df = frame.hint("rebalance", *split_by) if split_by else frame
    with replacing(frame.sparkSession, path) as target:
        output_df.write.partitionBy(*split_by).parquet(target)
    return (
        frame.sparkSession.read.schema(frame.schema).parquet(path).select(frame.columns)
    )


def write_json(frame: DataFrame, path: str) -> DataFrame:
    """Write one UTF-8 JSON object per row, including null fields, and read the output back.

    A path ending in ``.json`` becomes a single file that a web page can fetch, and requires exactly
    one row. Any other path becomes a folder of JSON Lines files, written in parallel.
    """
    spark = frame.sparkSession
    if path.endswith(".json"):
        _publish_object(spark, write_json(frame, new_work_path(spark, "json")), path)
    else:
        with replacing(spark, path) as target:
            frame.write.options(**JSON_OPTIONS).json(target)
    return read_json(spark, path, frame.schema)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON written by :func:`write_json`."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path, mode="FAILFAST")


def write_keyed_text(
    frame: DataFrame, path: str, key_col: str, text_col: str
) -> DataFrame:
    """Write each row's key and unescaped, single-line text as a tab-separated UTF-8 line.

    Returns a DataFrame that reads those two columns back from the output.
    """
    with replacing(frame.sparkSession, path) as target:
        frame.select(concat_ws("\t", col(key_col).cast("string"), text_col)).write.text(
            target
        )
    parts = split("value", "\t", 2)
    return frame.sparkSession.read.text(path).select(
        parts[0].cast(frame.schema[key_col].dataType).alias(key_col),
        parts[1].alias(text_col),
    )


def write_report(
    documents: DataFrame,
    path: str,
    by: Sequence[str] = (),
    separate_files: bool = False,
) -> DataFrame:
    """Write each row's ``markdown`` as UTF-8 text and read the documents back.

    A path ending in ``.md`` becomes a single file containing one document. Any other path becomes
    a folder of text files with many documents each, separated by horizontal rules, to avoid the
    small files problem with millions of series. ``separate_files`` forces one file per series,
    partitioned by the ``by`` columns.
    """
    spark = documents.sparkSession
    is_single_file = path.endswith(".md")
    reader = spark.read.schema("markdown string")
    if not (is_single_file or separate_files):
        with replacing(spark, path) as target:
            documents.select("markdown").write.text(target, lineSep=_DOCUMENT_SEPARATOR)
        return reader.text(path, lineSep=_DOCUMENT_SEPARATOR)
    folder, partition_cols = (
        (new_work_path(spark, "report"), ()) if is_single_file else (path, by)
    )
    with replacing(spark, folder) as target:
        documents.select(*partition_cols, "markdown").write.partitionBy(
            *partition_cols
        ).text(target)
    written_df = reader.text(folder, wholetext=True)
    if is_single_file:
        _publish_object(spark, written_df, path)
    return written_df.select("markdown")


def write_pages(pages: DataFrame, folder: str) -> None:
    """Write each row's ``page`` to a file at its relative ``path``, sequentially on the driver."""
    for path, page in pages.select("path", "page").toLocalIterator():
        files.write_text(pages.sparkSession, f"{folder}/{path}", page)


def _publish_object(spark: SparkSession, staged_df: DataFrame, path: str) -> None:
    file_rows = staged_df.select("_metadata.file_name").take(2)
    if len(file_rows) != 1:
        raise ValueError(
            f"{path} must hold exactly one object; name a folder for any other number"
        )
    source = next(
        name for name in staged_df.inputFiles() if name.endswith(file_rows[0].file_name)
    )
    files.copy_file(spark, source, path)
