"""Test readers, writers, stored tables and the shared workspace directory."""

import json
from datetime import datetime
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import isnull, raise_error

from tests.comparison import collect_sorted_rows
from tillwatch import workspace
from tillwatch.sources import files, readers, writers
from tillwatch.sources.stored import AppendTable, KeyedTable

NOTES_SCHEMA = "id bigint, note string"
SPARK_JOB_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture
def csv_file(tmp_path):
    def write(text, name="input.csv"):
        (tmp_path / name).write_text(text, encoding="utf-8")
        return str(tmp_path / name)

    return write


@pytest.fixture
def notes(spark):
    return lambda *rows: readers.create_literal_table(spark, rows, NOTES_SCHEMA)


def test_csv_column_types_are_inferred(spark, csv_file):
    df = readers.read_csv_inferred(
        spark, csv_file("month,spend,share\n2023-01,12000,0.5\n")
    )
    assert df.dtypes == [("month", "timestamp"), ("spend", "int"), ("share", "double")]


def test_typed_columns_are_resolved_by_name(spark, csv_file):
    path = csv_file('note,extra,id\n"a, ""b"" \\",x,7\n')
    assert collect_sorted_rows(readers.read_csv_typed(spark, path, NOTES_SCHEMA)) == [
        (7, 'a, "b" \\')
    ]
    with pytest.raises(ValueError, match="lacks the declared columns: amount"):
        readers.read_csv_typed(spark, path, "id bigint, amount double")


def test_mismatched_csv_headers_are_rejected(spark, csv_file, tmp_path):
    csv_file("id,note\n1,2\n", "a.csv")
    csv_file("note,id\n3,4\n", "b.csv")
    with pytest.raises(SPARK_JOB_ERRORS, match="header does not conform"):
        readers.read_csv_typed(spark, str(tmp_path), NOTES_SCHEMA).collect()


@pytest.mark.parametrize("cell", ["", "n/a", "Infinity"])
def test_blank_or_malformed_number_raises_only_in_strict_mode(spark, csv_file, cell):
    path = csv_file(f"id,amount\n1,{cell}\n")
    assert collect_sorted_rows(
        readers.read_csv_typed(spark, path, "amount double", strict=False)
    ) == [(None,)]
    with pytest.raises(PySparkException, match="blank or malformed amount"):
        readers.read_csv_typed(spark, path, "amount double").collect()


def test_fallback_is_used_only_for_missing_or_empty_input(
    spark, csv_file, tmp_path, notes
):
    def read(path):
        return collect_sorted_rows(
            readers.read_or_fallback(spark, str(path), lambda: notes((0, "fallback")))
        )

    assert read(tmp_path) == [(0, "fallback")]
    assert read(tmp_path / "missing.csv") == [(0, "fallback")]
    assert read(csv_file("", "nothing.csv")) == [(0, "fallback")]
    assert read(csv_file("id,note\n", "header.csv")) == [(0, "fallback")]
    assert read(csv_file("id,note\n1,real\n")) == [("1", "real")]


def test_corrupt_input_does_not_fall_back(spark, csv_file, notes):
    # Simulate a corrupt Parquet file.
    path = csv_file("not Parquet at all", "damaged.parquet")
    with pytest.raises(SPARK_JOB_ERRORS):
        readers.read_or_fallback(spark, path, notes, readers.read_export)


def test_json_preserves_nulls_unicode_and_microseconds(spark, tmp_path):
    rows = [(None, None), ('é "🍵"\n', datetime(2024, 3, 10, 2, 30, 0, 1))]
    df = spark.createDataFrame(rows, "text string, ts timestamp_ntz")
    assert collect_sorted_rows(writers.write_json(df, str(tmp_path / "out"))) == rows
    json_text = "".join(
        part.read_text("utf-8") for part in (tmp_path / "out").glob("part-*")
    )
    assert '{"text":null,"ts":null}' in json_text and "🍵" in json_text


def test_json_file_is_created_overwritten_and_limited_to_one_object(tmp_path, notes):
    output_path = tmp_path / "new folder" / "data.json"
    writers.write_json(notes((1, "a much longer first version")), str(output_path))
    writers.write_json(notes((2, None)), str(output_path))
    with pytest.raises(ValueError, match="exactly one object"):
        writers.write_json(notes((3, "a"), (4, "b")), str(output_path))
    assert json.loads(output_path.read_text()) == {"id": 2, "note": None}


@pytest.mark.parametrize(
    "write", [writers.write_table, writers.write_json, writers.write_report]
)
def test_overwrite_backs_up_existing_output(tmp_path, notes, write):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "precious.txt").write_text("mine")
    written_df = write(
        notes((1, "a")).selectExpr("note AS markdown"), f"{tmp_path}/out/"
    )
    assert [text.strip() for (text,) in collect_sorted_rows(written_df)] == ["a"]
    assert [file.read_text() for file in tmp_path.glob("_out-*.replaced/*")] == ["mine"]


def test_failed_overwrite_preserves_existing_table(spark, tmp_path, notes):
    path = f"{tmp_path}/out"
    writers.write_table(notes((1, "first")), path, split_by=["id"])
    failing_df = notes((2, "")).withColumn("note", raise_error("stop").cast("string"))
    with pytest.raises(SPARK_JOB_ERRORS):
        writers.write_table(failing_df, path, split_by=["id"])
    assert collect_sorted_rows(spark.read.parquet(path), "id", "note") == [(1, "first")]
    assert collect_sorted_rows(
        writers.write_table(notes((3, "last")), path, split_by=["id"])
    ) == [(3, "last")]


def test_uncommitted_files_are_retained_but_not_read(
    spark, tmp_path, notes, monkeypatch
):
    def crash(*_):
        raise InterruptedError("crashed on purpose")

    table = AppendTable(spark, str(tmp_path), NOTES_SCHEMA, ["id"])
    table.append(notes((1, "first")), 0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_at_once", crash)
        table.append(notes((2, "unfinished")), 1)
    files_before_retry = set(tmp_path.rglob("part-*"))
    assert collect_sorted_rows(table.append(notes((2, "retried")), 1)) == [
        (2, "retried")
    ]
    assert collect_sorted_rows(table.read()) == [(1, "first"), (2, "retried")]
    assert files_before_retry < set(tmp_path.rglob("part-*"))


@pytest.mark.parametrize("compact_after", [1, 2, 10])
def test_upserts_and_deletes_apply_in_order(spark, tmp_path, notes, compact_after):
    table = KeyedTable(
        spark, str(tmp_path), NOTES_SCHEMA, ["id"], "id % 2", compact_after
    )
    assert collect_sorted_rows(table.read()) == []
    table.replace(notes((None, "old"), (1, "old"), (2, "old"), (3, "old")), 0)
    table.upsert(notes((None, "new"), (1, "new")), 1)
    table.upsert(
        notes((1, "newer"), (2, None)).withColumn("gone", isnull("note")), 2, "gone"
    )
    table.upsert(notes((4, "added")), 3)
    assert collect_sorted_rows(table.read()) == [
        (None, "new"),
        (1, "newer"),
        (3, "old"),
        (4, "added"),
    ]
    assert collect_sorted_rows(table.read(before=2)) == [
        (None, "new"),
        (1, "new"),
        (2, "old"),
        (3, "old"),
    ]
    lookup_keys_df = notes((None, ""), (2, ""), (3, "")).select("id")
    assert collect_sorted_rows(table.read(matching=lookup_keys_df)) == [
        (None, "new"),
        (3, "old"),
    ]


def test_upsert_is_atomic_and_idempotent_per_version(spark, tmp_path, notes):
    table = KeyedTable(spark, str(tmp_path), NOTES_SCHEMA, ["id"])
    table.upsert(notes((1, "first")), 0)
    with pytest.raises(SPARK_JOB_ERRORS):
        table.upsert(
            notes((1, "")).withColumn("note", raise_error("stop").cast("string")), 1
        )
    assert (table.versions(), collect_sorted_rows(table.read())) == (
        [0],
        [(1, "first")],
    )
    table.upsert(notes((1, "second")), 1)
    table.upsert(notes((1, "replayed")), 1)
    assert collect_sorted_rows(table.read()) == [(1, "second")]


def test_append_new_deduplicates_by_key(spark, tmp_path, notes):
    table = AppendTable(spark, str(tmp_path), NOTES_SCHEMA, ["id"])
    assert collect_sorted_rows(
        table.append_new(notes((1, "a"), (1, "a"), (5, "b")), 0)
    ) == [(1, "a"), (5, "b")]
    for _ in range(2):
        assert collect_sorted_rows(table.append_new(notes((5, "b"), (3, "c")), 1)) == [
            (3, "c")
        ]
    assert collect_sorted_rows(table.append_new(notes(), 2)) == []
    assert collect_sorted_rows(table.read()) == [(1, "a"), (3, "c"), (5, "b")]


def test_compaction_is_per_bucket_and_original_bucketing_is_preserved(
    spark, tmp_path, notes
):
    table = AppendTable(
        spark, str(tmp_path), NOTES_SCHEMA, ["id"], "id div 100", compact_after=3
    )
    table.append(notes((1, "old")), 0)
    for version in range(1, 5):
        table.append(notes((100 + version, "new")), version)
    reopened = AppendTable(spark, str(tmp_path), NOTES_SCHEMA, ["id"], "id div 7")
    assert collect_sorted_rows(
        reopened.unseen(notes((1, ""), (103, ""), (105, ""))), "id"
    ) == [(105,)]
    assert {tuple(path.split("/")[-3:-1]) for path in reopened.read().inputFiles()} == {
        ("changes-0000000000", "_bucket=0"),
        ("snapshot-0000000003", "_bucket=1"),
        ("changes-0000000004", "_bucket=1"),
    }
    assert reopened.read().count() == 5


def test_unbucketed_table_raises_instead_of_reading_as_empty(spark, tmp_path, notes):
    notes((1, "a")).write.parquet(f"{tmp_path}/changes-0000000000")
    with pytest.raises(ValueError, match="without buckets"):
        AppendTable(spark, str(tmp_path), NOTES_SCHEMA, ["id"])


def test_temp_dir_is_removed_on_failure_without_affecting_other_data(spark, notes):
    materialized_df = workspace.materialize(notes((1, "stays")))
    with pytest.raises(InterruptedError), workspace.temporary_folder(spark) as temp_dir:
        materialized_df.write.parquet(f"{temp_dir}/step")
        raise InterruptedError
    assert files.glob(spark, temp_dir) == [] and collect_sorted_rows(
        materialized_df
    ) == [(1, "stays")]


def make_stub_session(master, conf):
    """Return a stub for a SparkSession that cannot be started in a test."""
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_work_paths_use_configured_shared_dir():
    session = make_stub_session(
        "yarn", {workspace.SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    )
    assert workspace.new_work_path(session, "step").startswith(
        "hdfs:///shared/tillwatch-app/step-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_dir(master):
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.new_work_path(make_stub_session(master, {}), "step")
