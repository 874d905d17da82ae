"""Refund-to-debit matching and fraud losses net of refunds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, when

from tillwatch.functions.columns import all_not_null, flag, alias_columns, make_struct
from tillwatch.functions.money import sum_money
from tillwatch.functions.times import format_month
from tillwatch.operators.frames import lookup, union_by_name
from tillwatch.operators.timeline import Timeline, sum_of
from tillwatch.operators.transactions import distinct_transactions
from tillwatch.operators.verdicts import latest_verdicts
from tillwatch.workspace import materialize

# A negative amount in these channels is a refund; elsewhere it is a deposit.
REFUND_CHANNELS = ("pos", "ecom")

_PAYMENT_MATCH_KEYS = ("account_id", "merchant_id", "amount")
_REFUND_COLUMNS = ("refund_id", "account_id", "merchant_id", "refunded_at", "amount")


def all_refunds(tx: DataFrame, notices: DataFrame) -> DataFrame:
    """Return distinct refunds, tagged by ``source``: the ``ledger`` or a merchant ``notice``."""
    refund_tx = tx.filter(col("channel").isin(*REFUND_CHANNELS) & (col("amount") < 0))
    ledger_refunds = refund_tx.withColumnsRenamed(
        {"tx_id": "refund_id", "ts": "refunded_at"}
    )
    sources = {
        "ledger": ledger_refunds.withColumn("amount", -col("amount")),
        "notice": notices,
    }
    tagged = (
        df.select(lit(name).alias("source"), *_REFUND_COLUMNS)
        for name, df in sources.items()
    )
    return union_by_name(tagged).distinct()


def refund_matches(tx: DataFrame, notices: DataFrame) -> DataFrame:
    """Return each refund with its matching debit, if any, and the fraud amount recovered.

    Matching is LIFO: in time order, each refund is matched to the latest unmatched debit at or
    before it with the same account, merchant and amount.
    """
    refunds = materialize(all_refunds(tx, notices))
    matched = refunds.join(
        _match_refunds_to_debits(tx, refunds), ["source", "refund_id"], "left"
    )
    fraud_refunded = when(col("debit_is_fraud") == 1, col("amount")).otherwise(0.0)
    return matched.withColumn("fraud_refunded", fraud_refunded)


def net_fraud_loss(tx: DataFrame, verdicts: DataFrame, notices: DataFrame) -> DataFrame:
    """Compute monthly fraud loss per merchant: as booked, after latest verdicts, net of refunds."""
    matches = _match_refunds_to_debits(tx, materialize(all_refunds(tx, notices)))
    refunded_debits = matches.select(
        alias_columns(tx_id="debit_tx_id", refunded=lit(True))
    )
    final_verdicts = latest_verdicts(verdicts).select(
        "tx_id", *alias_columns(verdict="is_fraud")
    )
    outcomes = materialize(final_verdicts.join(refunded_debits, "tx_id", "full"))

    is_booked_fraud = col("is_fraud") == 1
    is_final_fraud = coalesce("verdict", "is_fraud") == 1
    is_refunded = isnotnull("refunded")
    loss_metrics = alias_columns(
        booked_loss=sum_money("amount", is_booked_fraud),
        fraud_count=count_if(is_final_fraud),
        gross_loss=sum_money("amount", is_final_fraud),
        refunded_count=count_if(is_final_fraud & is_refunded),
        recovered=sum_money("amount", is_final_fraud & is_refunded),
        net_loss=sum_money("amount", is_final_fraud & ~is_refunded),
    )
    debits = tx.filter(col("amount") > 0).withColumn("month", format_month("ts"))
    return (
        distinct_transactions(debits, "merchant_id", "month", "amount", "is_fraud")
        .join(outcomes, "tx_id", "left")
        .filter(is_booked_fraud | is_final_fraud)
        .groupBy("merchant_id", "month")
        .agg(*loss_metrics)
    )


def _match_refunds_to_debits(tx: DataFrame, refunds: DataFrame) -> DataFrame:
    """Return the ``source``, ``refund_id`` and debit columns of each matched refund.

    LIFO matching is equivalent to matching nested brackets. A running count goes up for each debit
    and down for each refund, so a refund matches the debit that last crossed the same level and no
    iteration is needed.
    """
    valid_refunds = refunds.filter(all_not_null(*_PAYMENT_MATCH_KEYS, "refunded_at"))
    debits = tx.filter((col("amount") > 0) & isnotnull("ts"))
    debits = lookup(
        debits,
        valid_refunds.select(*_PAYMENT_MATCH_KEYS).distinct(),
        *_PAYMENT_MATCH_KEYS,
        how="semi"
    )
    debit = make_struct(debit_tx_id="tx_id", debit_ts="ts", debit_is_fraud="is_fraud")
    # Debits have a null source, so they sort before refunds with the same timestamp.
    events = debits.select(
        *_PAYMENT_MATCH_KEYS, "ts", *alias_columns(id="tx_id", debit=debit)
    ).unionByName(
        valid_refunds.withColumnsRenamed({"refunded_at": "ts", "refund_id": "id"}),
        allowMissingColumns=True,
    )
    is_refund = flag(isnotnull("source"))
    order_by = ["ts", "source", "id"]
    timeline = Timeline.of(materialize(events), _PAYMENT_MATCH_KEYS, order_by)
    timeline = timeline.add(open=sum_of(1 - 2 * is_refund))
    with_level = materialize(timeline.rows.withColumn("level", col("open") + is_refund))
    lagged = Timeline.of(
        with_level, [*_PAYMENT_MATCH_KEYS, "level"], order_by, previous=["debit"]
    ).rows
    matched = lagged.filter(isnotnull("previous_debit"))
    return matched.select("source", col("id").alias("refund_id"), "previous_debit.*")
