"""Tests that loads and merges are idempotent and independent of how the input is batched."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.odd_tables import DST_GAP_START, write_parquet_file
from tillwatch.operators.fraud import daily_fraud
from tillwatch.plans import ingest, merges
from tillwatch.queries import loads
from tillwatch.queries.inputs import table_paths
from tillwatch.sources.stored import IDS_PER_BUCKET_SETTING, KeyedTable

LABEL_COLUMNS = [
    "tx_id",
    "booked_label",
    "is_fraud",
    "verdict_id",
    "decided_at",
    "outcome",
]


def write_out_of_order_batches(output_dir, table_name, rows):
    """Write three Parquet batches (second half, first half, all rows) and return their paths."""
    midpoint = len(rows) // 2
    batches = (rows[midpoint:], rows[:midpoint], rows)
    return [
        write_parquet_file(output_dir / f"{n}.parquet", table_name, batch)
        for n, batch in enumerate(batches)
    ]


def test_card_export_load_ingests_each_file_once(spark, odd_dir, odd_rows, tmp_path):
    lines = odd_rows["card_export_lines"]
    partial_lines = [line for line in lines if line["file_id"] % 2]
    partial_path = write_parquet_file(
        tmp_path / "some.parquet", "card_export_lines", partial_lines
    )
    for source_path in (partial_path, *table_paths(odd_dir, "card_export_lines") * 2):
        loaded_df = ingest.load_card_exports(spark, source_path, str(tmp_path / "out"))
    assert_matches_sql(loaded_df, loads.CARD_CSV_INGEST_SQL, odd_dir)
    statuses = {status for (status,) in collect_sorted_rows(loaded_df, "status")}
    assert statuses == {"ok", "bad_header", "bad_shape", "bad_value"}
    quarantine_df = ingest.card_export_tables(spark, f"{tmp_path}/out")[1].read()
    source_rows = {tuple(line.values()) for line in lines}
    assert (
        set(collect_sorted_rows(quarantine_df, "file_id", "line_no", "line"))
        < source_rows
    )


def test_rejected_uploads_are_quarantined_intact(spark, odd_dir, odd_rows, tmp_path):
    loaded_df = ingest.load_sales_uploads(
        spark, *table_paths(odd_dir, "sales_uploads"), str(tmp_path)
    )
    rejected_statuses = dict(
        collect_sorted_rows(loaded_df.filter("status != 'ok'"), "upload_id", "status")
    )
    assert set(rejected_statuses.values()) == {"empty", "bad_header", "bad_value"}
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/quarantine")) == [
        (*upload.values(), rejected_statuses[upload["upload_id"]])
        for upload in odd_rows["sales_uploads"]
        if upload["upload_id"] in rejected_statuses
    ]


def test_ledger_load_is_idempotent_and_reconciles_with_source(
    spark, odd_dir, odd_rows, tmp_path
):
    input_paths = table_paths(odd_dir, "bank_transactions", "bank_accounts")
    first_run_rows = collect_sorted_rows(
        ingest.load_bank_ledger(spark, *input_paths, str(tmp_path))
    )
    loaded_df = ingest.load_bank_ledger(spark, *input_paths, str(tmp_path))
    assert collect_sorted_rows(loaded_df) == first_run_rows
    source_rows = odd_rows["bank_transactions"]
    assert loaded_df.agg(F.sum("copies")).first()[0] == len(source_rows)
    assert set(collect_sorted_rows(loaded_df, *source_rows[0])) == {
        tuple(row.values()) for row in source_rows
    }
    assert len(list((tmp_path / "accepted" / "tx_date=2024-03-10").glob("part-*"))) == 1


def test_ledger_load_rejects_input_missing_a_schema_column(spark, odd_dir, tmp_path):
    ledger_path, accounts_path = table_paths(
        odd_dir, "bank_transactions", "bank_accounts"
    )
    spark.read.parquet(ledger_path).drop("currency").write.parquet(f"{tmp_path}/short")
    with pytest.raises(ValueError, match="currency"):
        ingest.load_bank_ledger(
            spark, f"{tmp_path}/short", accounts_path, f"{tmp_path}/out"
        )


def test_daily_refresh_resumes_after_interruption(
    spark, odd_dir, tmp_path, monkeypatch
):
    refresh_args = (spark, *table_paths(odd_dir, "bank_transactions"), str(tmp_path))
    table = merges.daily_fraud_table(spark, str(tmp_path))
    original_upsert = KeyedTable.upsert

    def fail_on_third_load(self, rows, version):
        if version == 2:
            raise InterruptedError
        original_upsert(self, rows, version)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_third_load)
        merges.refresh_daily_fraud(*refresh_args)
    assert {
        month.month for (month,) in collect_sorted_rows(table.read(), "load_month")
    } == {2, 3}

    for _ in range(2):
        changelog_df = merges.refresh_daily_fraud(*refresh_args)
        changes = assert_matches_sql(
            changelog_df, loads.DAILY_FRAUD_INCREMENTAL_REFRESH_SQL, odd_dir
        )
    latest_changes = {row[1]: row for row in sorted(changes, key=lambda row: row[0])}
    assert set(collect_sorted_rows(table.read())) == set(latest_changes.values())


@pytest.mark.parametrize(
    "first, second",
    [
        pytest.param("posted_at < '2024-03-11'", "true", id="a month that has grown"),
        pytest.param("tx_id % 3 > 0", "tx_id % 3 = 0", id="only new rows"),
        pytest.param(
            "month(posted_at) > 2", "month(posted_at) = 2", id="an earlier month"
        ),
    ],
)
def test_daily_refresh_is_independent_of_batching(
    spark, odd_dir, tmp_path, first, second
):
    ledger_df = spark.read.parquet(*table_paths(odd_dir, "bank_transactions"))
    for batch_id, batch_filter in enumerate([first, second]):
        ledger_df.filter(batch_filter).write.parquet(f"{tmp_path}/{batch_id}")
        changelog_df = merges.refresh_daily_fraud(
            spark, f"{tmp_path}/{batch_id}", f"{tmp_path}/out"
        )
    assert_matches_sql(changelog_df, loads.DAILY_FRAUD_INCREMENTAL_REFRESH_SQL, odd_dir)
    stored_df = (
        merges.daily_fraud_table(spark, f"{tmp_path}/out")
        .read()
        .drop("load_month", "change")
    )
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        daily_fraud(ledger_df.distinct())
    )


def test_unmatched_verdicts_apply_to_late_arriving_transactions(
    spark, odd_dir, odd_rows, tmp_path
):
    partial_path, _, full_path = write_out_of_order_batches(
        tmp_path, "bank_transactions", odd_rows["bank_transactions"]
    )
    empty_path = write_parquet_file(tmp_path / "none.parquet", "fraud_verdicts", [])
    for ledger_path, verdicts_path in (
        (partial_path, *table_paths(odd_dir, "fraud_verdicts")),
        (full_path, empty_path),
    ):
        merges.store_bank_transactions(spark, ledger_path, f"{tmp_path}/out")
        merged_df = merges.merge_fraud_labels(spark, verdicts_path, f"{tmp_path}/out")
    assert_matches_sql(
        merged_df.select(LABEL_COLUMNS), loads.FRAUD_LABEL_MERGE_SQL, odd_dir
    )


def test_label_merge_handles_out_of_order_verdicts(spark, odd_dir, odd_rows, tmp_path):
    verdicts = sorted(odd_rows["fraud_verdicts"], key=lambda row: row["decided_at"])
    merges.store_bank_transactions(
        spark, *table_paths(odd_dir, "bank_transactions"), f"{tmp_path}/out"
    )
    for batch_path in write_out_of_order_batches(tmp_path, "fraud_verdicts", verdicts):
        merged_df = merges.merge_fraud_labels(spark, batch_path, f"{tmp_path}/out")
    assert_matches_sql(
        merged_df.select(LABEL_COLUMNS), loads.FRAUD_LABEL_MERGE_SQL, odd_dir
    )
    unmatched_df = merges.unmatched_verdicts_table(spark, f"{tmp_path}/out").read()
    expected_unmatched_ids = {
        (row["verdict_id"],) for row in verdicts if row["tx_id"] < 2**32
    }
    assert (
        collect_sorted_rows(unmatched_df, "verdict_id")
        == sorted(expected_unmatched_ids)
        != []
    )


def test_sales_merge_handles_out_of_order_restatements(
    spark, odd_dir, odd_rows, tmp_path
):
    changes = sorted(odd_rows["sales_restatements"], key=lambda row: row["restated_at"])
    merges.store_monthly_sales(
        spark, *table_paths(odd_dir, "monthly_sales"), f"{tmp_path}/out"
    )
    for batch_path in write_out_of_order_batches(
        tmp_path, "sales_restatements", changes
    ):
        merged_df = merges.merge_sales_restatements(
            spark, batch_path, f"{tmp_path}/out"
        )
    assert_matches_sql(merged_df, loads.SALES_RESTATEMENT_MERGE_SQL, odd_dir)
    unknown_changes = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/unknown_changes/changes-*/_bucket=*")
    )
    assert len(unknown_changes) == len(set(unknown_changes))
    assert {row[4] for row in unknown_changes} == {None, "upsert ", "upſert"}


def test_label_merge_prunes_unaffected_buckets(
    spark, configure, buckets_read, tmp_path
):
    configure(IDS_PER_BUCKET_SETTING, 10)
    ledger_path = write_parquet_file(
        tmp_path / "tx", "bank_transactions", [{"tx_id": n} for n in range(200)]
    )
    verdict = {"verdict_id": 1, "tx_id": 73, "decided_at": DST_GAP_START, "is_fraud": 1}
    merges.store_bank_transactions(spark, ledger_path, f"{tmp_path}/out")
    buckets_read.clear()
    verdicts_path = write_parquet_file(
        tmp_path / "verdicts", "fraud_verdicts", [verdict]
    )
    merged_df = merges.merge_fraud_labels(spark, verdicts_path, f"{tmp_path}/out")
    # Skip the last two scans (the returned table's snapshot and changes): the job never runs them.
    assert [
        buckets for name, buckets in buckets_read[:-2] if name == "transactions"
    ] == [{7}, {7}]
    assert collect_sorted_rows(merged_df.filter("is_fraud = 1"), "tx_id") == [(73,)]
