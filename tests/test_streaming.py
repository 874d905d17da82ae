"""Streams end with the batch answer, across many batches, redeliveries, restarts and crashes."""

import itertools
import json
import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.odd_tables import DST_GAP_START, write_parquet_file, write_tables
from tillwatch.queries import streams
from tillwatch.queries.inputs import table_paths
from tillwatch.sources import stored
from tillwatch.streaming import bookings, cards, ledger, sales
from tillwatch.streaming.runner import Pace

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
BANK = ["bank_transactions"]
CARDS = ["card_transactions"]

# Each job with its streamed tables, its static tables and the statement that it must match.
JOBS = {
    bookings.stream_transactions: (BANK, [], streams.STREAM_TRANSACTION_INGEST_SQL),
    bookings.stream_top_accounts: (
        BANK,
        ["bank_accounts", "bank_customers"],
        streams.STREAM_TOP_ACCOUNTS_SQL,
    ),
    bookings.stream_fraud_points: (BANK, [], streams.STREAM_RECENT_FRAUD_POINTS_SQL),
    bookings.stream_sessions: (BANK, [], streams.STREAM_ACCOUNT_SESSIONS_SQL),
    bookings.stream_verdict_matches: (
        [*BANK, "fraud_verdicts"],
        [],
        streams.STREAM_VERDICT_MATCHES_SQL,
    ),
    ledger.stream_balances: (
        BANK,
        ["bank_accounts"],
        streams.STREAM_ACCOUNT_BALANCES_SQL,
    ),
    ledger.stream_risk_alerts: (
        BANK,
        ["bank_customers"],
        streams.STREAM_RISK_ALERTS_SQL,
    ),
    cards.stream_daily_fraud: (CARDS, [], streams.STREAM_DAILY_FRAUD_SQL),
    cards.stream_merchant_alerts: (CARDS, [], streams.STREAM_MERCHANT_FRAUD_ALERTS_SQL),
    sales.stream_sales_fit: (["monthly_sales"], [], streams.STREAM_SALES_FIT_SQL),
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Drop a file of rows into a table's folder, later than all files before it."""
    clock = itertools.count(1_700_000_000)

    def drop(table, rows):
        arrival = next(clock)
        # Written under a hidden name first, so that a running stream never sees half a file.
        hidden = write_parquet_file(tmp_path / table / f".{arrival}", table, rows)
        os.utime(hidden, (arrival, arrival))
        os.rename(hidden, tmp_path / table / f"{arrival}.parquet")
        return str(tmp_path / table)

    return drop


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_result_survives_a_crash_after_every_write(
    spark, odd_dir, odd_rows, tmp_path, deliver, monkeypatch, job
):
    streamed, static, statement = JOBS[job]

    def run():
        folders = [str(tmp_path / table) for table in streamed]
        return job(
            spark,
            *folders,
            *table_paths(odd_dir, *static),
            f"{tmp_path}/out",
            pace=ONE_FILE_PER_BATCH,
        )

    def deliver_third(number):
        for table in streamed:
            rows = odd_rows[table]
            if job.__module__ == ledger.__name__:
                rows = sorted(rows, key=lambda row: row["tx_id"])
            deliver(
                table, rows[number * len(rows) // 3 : (number + 1) * len(rows) // 3]
            )

    write = stored._VersionedFolder._write

    def write_then_crash(table, rows, kind, version):
        is_new = version not in table.versions()
        write(table, rows, kind, version)
        if is_new:
            raise InterruptedError("crashed on purpose")

    def crashes():
        try:
            run()
        except StreamingQueryException as error:
            assert "crashed on purpose" in str(error)
            return True
        return False

    deliver_third(0)
    run()
    deliver_third(1)
    with monkeypatch.context() as patch:
        patch.setattr(stored._VersionedFolder, "_write", write_then_crash)
        assert len(list(iter(crashes, False))) >= 1
    deliver_third(2)
    if streamed != CARDS:
        deliver_third(0)
    assert_matches_sql(run(), statement, odd_dir)


def test_a_job_with_an_interval_keeps_running_until_stopped(spark, tmp_path, deliver):
    payment = {"tx_id": 1, "timestamp": "2024-01-01 10:00:00"}
    arguments = (
        spark,
        deliver(*CARDS, [payment]),
        f"{tmp_path}/out",
        Pace(interval="0.1 seconds"),
    )
    with ThreadPoolExecutor() as background:
        job = background.submit(cards.stream_daily_fraud, *arguments)
        while not (spark.streams.active or job.done()):
            time.sleep(0.05)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            deliver(*CARDS, [payment] * 2)
            query.processAllAvailable()
            assert not job.done()
        finally:
            query.stop()
        assert collect_sorted_rows(job.result(), "tx_count") == [(3,)]


def test_a_late_payment_joins_two_sessions(spark, tmp_path, deliver):
    def pay(*minutes):
        times = [DST_GAP_START.replace(minute=minute) for minute in minutes]
        rows = [
            {"tx_id": ts.minute, "account_id": "A", "ts": ts, "amount": 1.0}
            for ts in times
        ]
        folder = deliver("bank_transactions", rows)
        sessions = bookings.stream_sessions(spark, folder, f"{tmp_path}/out")
        return [
            (row[1].minute, row[2].minute, row[3])
            for row in collect_sorted_rows(sessions)
        ]

    assert pay(5, 59) == [(5, 5, 1), (59, 59, 1)]
    assert pay(29) == [(5, 59, 3)]
    assert pay(0, 30) == [(0, 59, 5)]


def test_an_account_keeps_its_totals_when_its_segment_changes(spark, tmp_path, deliver):
    def board_after(tx_id, segment):
        owner = {"account_id": "A", "customer_id": "C", "segment": segment}
        static = {"bank_accounts": [owner], "bank_customers": [owner]}
        tables = table_paths(write_tables(tmp_path / segment, static), *static)
        folder = deliver(
            *BANK, [{"tx_id": tx_id, "account_id": "A", "amount": 2.0, "is_fraud": 1}]
        )
        return collect_sorted_rows(
            bookings.stream_top_accounts(spark, folder, *tables, f"{tmp_path}/out")
        )

    assert board_after(1, "student") == [("student", 1, "A", 1, 1, 2.0)]
    assert board_after(2, "retail") == [("retail", 1, "A", 2, 2, 4.0)]


def test_late_legitimate_payments_withdraw_an_alert(spark, tmp_path, deliver):
    def alerts_after(label, count):
        row = {
            "tx_id": 1,
            "timestamp": "2024-01-01 10:00:00",
            "merchant": "M",
            "is_fraud": label,
        }
        folder = deliver("card_transactions", [row] * count)
        return cards.stream_merchant_alerts(spark, folder, f"{tmp_path}/out").count()

    assert [alerts_after(1, 3), alerts_after(0, 12), alerts_after(0, 1)] == [4, 4, 0]
    assert alerts_after(1, 1) == 4


def test_a_late_old_fraud_does_not_push_a_newer_one_off_the_map(
    spark, tmp_path, deliver
):
    def shown_after(*days):
        point = {"account_id": "A", "lat": 1.0, "lon": 2.0, "is_fraud": 1}
        rows = [
            {**point, "tx_id": day, "ts": DST_GAP_START.replace(day=day)}
            for day in days
        ]
        bookings.stream_fraud_points(
            spark, deliver(*BANK, rows), f"{tmp_path}/out", top=2
        )
        published = json.loads((tmp_path / "out" / "points.json").read_text())
        return [point["tx_id"] for point in published["geo_points"]]

    assert [shown_after(5, 6, 7), shown_after(1, 7), shown_after(8)] == [
        [7, 6],
        [7, 6],
        [8, 7],
    ]


def test_an_unseen_older_transaction_stops_the_job_or_is_set_aside(
    spark, tmp_path, deliver
):
    opened = [{"account_id": "A", "opening_balance": 100.0}]
    accounts = write_parquet_file(tmp_path / "accounts", "bank_accounts", opened)
    output = f"{tmp_path}/out"

    def state_after(*ids, **options):
        folder = deliver(
            *BANK, [{"tx_id": n, "account_id": "A", "amount": 10.0} for n in ids]
        )
        balances = ledger.stream_balances(spark, folder, accounts, output, **options)
        return collect_sorted_rows(balances, "balance", "tx_count")

    assert state_after(1, 3) == state_after(1) == [(80.0, 2)]
    with pytest.raises(StreamingQueryException, match="transaction 2 came after 3"):
        state_after(2, 4)
    assert state_after(2, set_late_aside=True) == [(70.0, 3)]
    assert collect_sorted_rows(
        ledger.open_out_of_order_table(spark, output).read()
    ) == [(2, "A", 3)]


def test_an_output_without_its_checkpoint_is_refused(spark, tmp_path, deliver):
    folder = deliver(*BANK, [{"tx_id": 1}])
    bookings.stream_transactions(spark, folder, f"{tmp_path}/out")
    shutil.copytree(
        tmp_path / "out", tmp_path / "copy", ignore=lambda *_: ["checkpoint"]
    )
    with pytest.raises(RuntimeError, match="is not the checkpoint"):
        bookings.stream_transactions(
            spark, deliver(*BANK, [{"tx_id": 2}]), f"{tmp_path}/copy"
        )


def test_a_batch_reads_only_the_buckets_it_touches(
    spark, configure, buckets_read, tmp_path, deliver
):
    configure(stored.IDS_PER_BUCKET_SETTING, 10)

    def sessions_after(ids):
        rows = [
            {"tx_id": n, "account_id": "A", "ts": DST_GAP_START + timedelta(n)}
            for n in ids
        ]
        return bookings.stream_sessions(
            spark, deliver(*BANK, rows), f"{tmp_path}/out"
        ).count()

    assert sessions_after(range(195)) == 195
    buckets_read.clear()
    assert sessions_after([3, 195]) == 196
    # The last two scans are the returned table's snapshot and changes.
    read = dict(buckets_read[:-2])
    assert read["seen_payments"] == {0, 19} and len(read["sessions"]) == 1
