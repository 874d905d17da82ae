"""Fraud losses after applying case verdicts and refunds."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import refunds
from tillwatch.plans.fraud import loss_statement
from tillwatch.queries import shared_sql as sql
from tillwatch.queries.inputs import read_bank_transactions, table_paths
from tillwatch.sources.readers import read_table
from tillwatch.workspace import new_work_path


def refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ledger refund or refund notice to the debit it reverses, if any."""
    notices_df = read_table(spark, data_dir, "refund_notices")
    return refunds.refund_matches(read_bank_transactions(spark, data_dir), notices_df)


# Refunds with the same account, merchant and amount are matched sequentially.
REFUND_MATCHES_SQL = f"""
WITH RECURSIVE refunds AS (
    SELECT *, (account_id, merchant_id, amount) AS payment,
           row_number() OVER (PARTITION BY account_id, merchant_id, amount
                              ORDER BY refunded_at, source, refund_id) AS turn
    FROM (SELECT 'notice' AS source, refund_id, account_id, merchant_id, refunded_at, amount
          FROM refund_notices
          UNION
          SELECT 'ledger', tx_id, account_id, merchant_id, ts, -amount FROM bank_transactions
          WHERE channel IN ('pos', 'ecom') AND amount < 0)),
choices AS (
    SELECT payment, turn,
           list(tx_id ORDER BY ts DESC, tx_id DESC) FILTER (WHERE ts <= refunded_at) AS debits
    FROM refunds LEFT JOIN (FROM {sql.LEDGER} WHERE amount > 0)
    USING (account_id, merchant_id, amount) GROUP BY ALL),
turns AS (
    SELECT payment, turn, [debits[1]] AS taken FROM choices WHERE turn = 1
    UNION ALL
    SELECT c.payment, c.turn,
           taken || [[debit FOR debit IN debits IF NOT list_contains(taken, debit)][1]]
    FROM turns t JOIN choices c ON c.payment = t.payment AND c.turn = t.turn + 1)
SELECT refunds.* EXCLUDE (payment, turn), tx_id AS debit_tx_id, ts AS debit_ts,
       is_fraud AS debit_is_fraud, if(is_fraud = 1, refunds.amount, 0) AS fraud_refunded
FROM refunds LEFT JOIN turns USING (payment, turn) LEFT JOIN {sql.LEDGER} ON tx_id = taken[-1]
"""


def net_fraud_loss_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return monthly fraud losses per merchant, gross and net of refunds."""
    input_paths = table_paths(
        data_dir, "bank_transactions", "fraud_verdicts", "refund_notices"
    )
    return loss_statement(spark, *input_paths, new_work_path(spark, "fraud-losses"))


NET_FRAUD_LOSS_JOB_SQL = f"""
SELECT merchant_id, strftime(ts, '%Y-%m') AS month, {sql.sum_money("amount", "booked")} AS booked_loss,
       {sql.count("final")} AS fraud_count, {sql.sum_money("amount", "final")} AS gross_loss,
       {sql.count("final AND refunded")} AS refunded_count,
       {sql.sum_money("amount", "final AND refunded")} AS recovered,
       {sql.sum_money("amount", "final AND NOT refunded")} AS net_loss
FROM (SELECT tx.*, tx.is_fraud = 1 AS booked, coalesce(verdict.is_fraud, tx.is_fraud) = 1 AS final,
             debit_tx_id IS NOT NULL AS refunded
      FROM {sql.LEDGER} tx LEFT JOIN {sql.LATEST_VERDICTS} verdict USING (tx_id)
      LEFT JOIN ({REFUND_MATCHES_SQL}) ON debit_tx_id = tx_id)
WHERE amount > 0 AND (booked OR final) GROUP BY ALL
"""
