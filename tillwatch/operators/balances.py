"""Running account balances, floored at zero.

The recurrence ``max(0, balance - amount)`` appears to need a loop. However, each shortfall written
off by the floor is equivalent to extra funding, and the total funding required so far is the
maximum cumulative debit. With ``spent`` as the cumulative debit, the closed form is

    balance = max(opening balance, running maximum of spent) - spent

Both running aggregates can be computed in slices, so even skewed accounts run in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    to_date,
    when,
)

from tillwatch.functions.columns import alias_columns
from tillwatch.functions.money import to_cents, to_cents_or_zero, to_dollars
from tillwatch.operators.risk import TIME_ORDER
from tillwatch.operators.timeline import (
    PRECEDING_FRAME,
    Timeline,
    max_of,
    row_count,
    sum_of,
)


def running_balance(
    tx: DataFrame,
    accounts: DataFrame,
    order: Sequence[str] = TIME_ORDER,
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add ``sequence_no``, and the ``balance`` and ``shortfall`` after each distinct transaction.

    The shortfall is the amount by which a debit exceeds the balance; it is not carried forward. A
    null amount counts as 0. Without an opening balance, balance and shortfall are null. The same
    window also adds the lagged value of each column in ``previous``.
    """
    timeline = Timeline.of(tx, ["account_id"], order, previous)
    timeline = timeline.add(
        sequence_no=row_count(), _spent=sum_of(to_cents_or_zero("amount"))
    )
    timeline = timeline.add(_peak=max_of("_spent", PRECEDING_FRAME))
    raw_balance = greatest(to_cents("opening_balance"), "_peak") - col("_spent")
    has_opening_balance = col("opening_balance").isNotNull()
    balance_cols = {
        "balance": when(has_opening_balance, to_dollars(greatest(raw_balance, lit(0)))),
        "shortfall": when(
            has_opening_balance, to_dollars(greatest(-raw_balance, lit(0)))
        ),
    }
    joined = timeline.with_table(accounts.select("account_id", "opening_balance"))
    return joined.withColumns(balance_cols).drop("_spent", "_peak")


def daily_closing_balance(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account's closing balance for every calendar day from its first to last payment.

    Transactions with a null timestamp are applied first and are not assigned to a day. Accounts
    without an opening balance are excluded.
    """
    debits = tx.withColumn("debit", to_cents_or_zero("amount"))
    daily = (
        Timeline.of(debits, ["account_id"], TIME_ORDER)
        .add(spent=sum_of("debit"))
        .rows.groupBy("account_id", to_date("ts").alias("active_date"))
        .agg(
            *alias_columns(count=count("*"), debit=F.sum("debit"), peak=F.max("spent"))
        )
        .join(accounts.filter(col("opening_balance").isNotNull()), "account_id")
    )
    # With only one row per account and date, partitions are small enough for a regular window.
    window = Window.partitionBy("account_id").orderBy("active_date")
    total_funding = greatest(to_cents("opening_balance"), F.max("peak").over(window))
    daily = daily.withColumns(
        {
            "closing_balance": to_dollars(total_funding - F.sum("debit").over(window)),
            "until": coalesce(lead("active_date").over(window) - 1, "active_date"),
        }
    )
    is_active_date = col("date") == col("active_date")
    return daily.withColumn("date", explode(sequence("active_date", "until"))).select(
        "account_id",
        "date",
        when(is_active_date, col("count")).otherwise(0).alias("tx_count"),
        when(is_active_date, to_dollars("debit")).otherwise(0.0).alias("net_debit"),
        "closing_balance",
    )
