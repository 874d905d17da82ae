"""Streaming jobs for bank transactions that arrive in ledger order (ascending ``tx_id``).

Order within a micro-batch does not matter, and redelivered transactions are deduplicated by ID
across all batches. A new transaction older than the last one applied to its account cannot be
applied retroactively. It fails the job or, with ``set_late_aside``, is written to the
``out_of_order`` table in the output directory.

Each job keeps one state row per account. State is stored in a table rather than in a per-key
stateful operator, so that a batch for a hot account can still be split across tasks.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, max_by

from tillwatch.functions.columns import flag, alias_columns
from tillwatch.functions.money import sum_money
from tillwatch.operators.balances import running_balance
from tillwatch.operators.frames import lookup
from tillwatch.operators.risk import (
    LEDGER_ORDER,
    RiskRules,
    flag_device_change,
    score_transactions,
)
from tillwatch.sources import schemas
from tillwatch.sources.readers import read_parquet
from tillwatch.sources.stored import (
    AppendTable,
    KeyedTable,
    bucket_by_hash,
    bucket_by_id_range,
)
from tillwatch.streaming.runner import Pace, read_parquet_stream, run_batches
from tillwatch.workspace import materialize

_BALANCE_SCHEMA = """
    account_id string, balance double, tx_count bigint, last_tx_id bigint, floored_count bigint,
    shortfall double
"""
_LAST_DEVICE_SCHEMA = "account_id string, last_tx_id bigint, device_id string"
_ALERT_SCHEMA = """
    tx_id bigint, account_id string, ts timestamp_ntz, amount double, device_change int,
    risk_score double
"""
_NON_SCORING_COLUMNS = (
    "mcc",
    "merchant_id",
    "currency",
    "ip_country",
    "is_fraud",
    "posted_at",
)


def stream_balances(
    spark: SparkSession,
    input_path: str,
    accounts_path: str,
    output_path: str,
    set_late_aside: bool = False,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each account's balance, number of times floored at zero, and total shortfall."""
    balances_table = _open_account_table(
        spark, f"{output_path}/balances", _BALANCE_SCHEMA
    )
    accounts_df = read_parquet(spark, accounts_path, schemas.BANK_ACCOUNTS)
    load_state = _make_state_loader(balances_table, output_path, set_late_aside)

    def update_balances(batch_df: DataFrame, batch_id: int) -> None:
        state_df, debits_df = load_state(batch_df, batch_id)
        opening_balances_df = accounts_df.join(
            state_df, "account_id", "left"
        ).withColumn("opening_balance", coalesce("balance", "opening_balance"))
        running_df = running_balance(
            debits_df, opening_balances_df, LEDGER_ORDER
        ).filter(isnotnull("balance"))
        state_cols = alias_columns(
            tx_count=lit(1),
            last_tx_id="tx_id",
            floored_count=flag(col("shortfall") > 0),
        )
        combined_df = state_df.unionByName(
            running_df.select("account_id", "balance", "shortfall", *state_cols)
        )
        agg_exprs = alias_columns(
            balance=max_by("balance", "last_tx_id"),
            tx_count=F.sum("tx_count"),
            last_tx_id=F.max("last_tx_id"),
            floored_count=F.sum("floored_count"),
            shortfall=sum_money("shortfall"),
        )
        balances_table.upsert(
            combined_df.groupBy("account_id").agg(*agg_exprs), batch_id
        )

    ledger_df = read_parquet_stream(spark, input_path, schemas.BANK_TRANSACTIONS, pace)
    run_batches(
        ledger_df.select("tx_id", "account_id", "amount"),
        update_balances,
        output_path,
        pace,
    )
    return balances_table.read()


def stream_risk_alerts(
    spark: SparkSession,
    input_path: str,
    customers_path: str,
    output_path: str,
    min_score: float = 0.5,
    rules: RiskRules = RiskRules(),
    set_late_aside: bool = False,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score incoming bank transactions and append the high-risk ones to the alerts table."""
    devices_table = _open_account_table(
        spark, f"{output_path}/last_devices", _LAST_DEVICE_SCHEMA
    )
    alerts_table = _open_transaction_table(
        spark, f"{output_path}/alerts", _ALERT_SCHEMA
    )
    customers_df = read_parquet(spark, customers_path, schemas.BANK_CUSTOMERS)
    load_state = _make_state_loader(devices_table, output_path, set_late_aside)

    def generate_alerts(batch_df: DataFrame, batch_id: int) -> None:
        state_df, payments_df = load_state(batch_df, batch_id)
        # Prepend each account's last known device to the batch as a seed row that is not scored.
        seed_df = state_df.withColumn("tx_id", col("last_tx_id"))
        combined_df = payments_df.unionByName(seed_df, allowMissingColumns=True)
        flagged_df = flag_device_change(combined_df, LEDGER_ORDER).filter(
            isnull("last_tx_id")
        )
        scored_df = score_transactions(flagged_df, customers_df, rules)
        alerts_table.append(scored_df.filter(col("risk_score") >= min_score), batch_id)
        agg_exprs = alias_columns(
            last_tx_id=F.max("tx_id"), device_id=max_by("device_id", "tx_id")
        )
        devices_table.upsert(
            payments_df.groupBy("account_id").agg(*agg_exprs), batch_id
        )

    ledger_df = read_parquet_stream(spark, input_path, schemas.BANK_TRANSACTIONS, pace)
    run_batches(
        ledger_df.drop(*_NON_SCORING_COLUMNS), generate_alerts, output_path, pace
    )
    return alerts_table.read()


def open_out_of_order_table(spark: SparkSession, output_path: str) -> AppendTable:
    """Open the table of late transactions, each with its account's ``last_tx_id`` at arrival."""
    ddl = "tx_id bigint, account_id string, last_tx_id bigint"
    return _open_transaction_table(spark, f"{output_path}/out_of_order", ddl)


def _open_account_table(spark: SparkSession, path: str, ddl: str) -> KeyedTable:
    return KeyedTable(
        spark, path, ddl, ["account_id"], bucket_by_hash(spark, "account_id")
    )


def _open_transaction_table(spark: SparkSession, path: str, ddl: str) -> AppendTable:
    return AppendTable(spark, path, ddl, ["tx_id"], bucket_by_id_range(spark, "tx_id"))


def _make_state_loader(
    state_table: KeyedTable, output_path: str, set_late_aside: bool
) -> Callable[[DataFrame, int], tuple[DataFrame, DataFrame]]:
    """Build a function that returns a batch's stored account state and its new, in-order rows."""
    seen_ids_table = _open_transaction_table(
        state_table.spark, f"{output_path}/seen_ids", "tx_id bigint"
    )
    out_of_order_table = open_out_of_order_table(state_table.spark, output_path)

    def load_state(batch_df: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        seen_ids_table.append_new(batch_df, batch_id)
        if batch_id == 0:
            return state_table.read(before=0), batch_df
        new_df = materialize(seen_ids_table.unseen(batch_df, before=batch_id))
        state_df = materialize(
            state_table.read(batch_id, matching=new_df.select("account_id").distinct())
        )
        joined_df = lookup(
            new_df, state_df.select("account_id", "last_tx_id"), "account_id"
        )
        is_in_order = isnull("last_tx_id") | (col("tx_id") > col("last_tx_id"))
        if late_row := joined_df.filter(~is_in_order).first():
            if not set_late_aside:
                raise ValueError(
                    f"transaction {late_row.tx_id} came after {late_row.last_tx_id} of the same account; "
                    "deliver files in ledger order, or resume with set_late_aside"
                )
            out_of_order_table.append_new(joined_df.filter(~is_in_order), batch_id)
        return state_df, joined_df.filter(is_in_order).drop("last_tx_id")

    return load_state
