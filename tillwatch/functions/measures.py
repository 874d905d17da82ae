"""Fraud label predicates and the measures shared by all fraud breakdowns.

Rows with a null label or one other than 0 or 1 are neither fraudulent nor legitimate. They count
only toward ``tx_count`` and ``total_amount``, so ``legit_amount`` cannot be derived as
``total_amount - fraud_amount``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillwatch.functions.money import sum_money

COUNT_MEASURES = ("tx_count", "fraud_count")
AMOUNT_MEASURES = ("total_amount", "fraud_amount", "legit_amount")


def is_fraud() -> Column:
    """Check whether a transaction is labelled as fraud."""
    return col("is_fraud") == 1


def is_legit() -> Column:
    """Check whether a transaction is labelled as legitimate."""
    return col("is_fraud") == 0


def is_labelled() -> Column:
    """Check whether a transaction has a valid label (0 or 1)."""
    return col("is_fraud").isin(0, 1)


def fraud_measures(*names: str) -> list[Column]:
    """Build transaction aggregates for names from ``COUNT_MEASURES`` and ``AMOUNT_MEASURES``."""
    builders = {
        "tx_count": lambda: count("*"),
        "fraud_count": lambda: count_if(is_fraud()),
        "total_amount": lambda: sum_money("amount"),
        "fraud_amount": lambda: sum_money("amount", is_fraud()),
        "legit_amount": lambda: sum_money("amount", is_legit()),
    }
    return [builders[name]().alias(name) for name in names]


def roll_up_measures(*names: str) -> list[Column]:
    """Build aggregates that sum measures already computed at a finer grain."""
    return [
        (sum_money(name) if name in AMOUNT_MEASURES else F.sum(name)).alias(name)
        for name in names
    ]
