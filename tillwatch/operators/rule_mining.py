"""Mine minimal combinations of transaction attributes that predict fraud."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    col,
    explode,
    hour,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)

from tillwatch.functions.columns import flag, alias_columns
from tillwatch.functions.measures import (
    COUNT_MEASURES,
    fraud_measures,
    is_labelled,
    roll_up_measures,
)
from tillwatch.operators.frames import lookup
from tillwatch.operators.risk import RiskRules
from tillwatch.operators.transactions import distinct_transactions
from tillwatch.workspace import materialize

ATTRIBUTES = (
    "channel",
    "mcc",
    "merchant_id",
    "merchant_country",
    "ip_country",
    "amount_band",
    "night",
)
# Processing high-cardinality attributes first prunes the most rows and keeps later groups small.
_MANY_VALUED = ("merchant_id", "mcc", "merchant_country", "ip_country")


def mine_fraud_rules(
    tx: DataFrame,
    min_frauds: int = 10,
    min_precision: float = 0.5,
    rules: RiskRules = RiskRules(),
) -> DataFrame:
    """Return the strong rules that have no strong proper subset, with their precision and recall.

    A rule requires specific values for some ``ATTRIBUTES`` and is null in the others. It is strong
    if it matches at least ``min_frauds`` frauds and reaches ``min_precision`` on labelled
    transactions. The ledger is scanned once; rule counts come from its distinct attribute patterns.
    """
    amount = col("amount")
    derived_cols = {
        "amount_band": when(amount <= rules.harmless_amount, "small")
        .when(amount <= rules.amount_limit, "usual")
        .when(amount > rules.amount_limit, "high"),
        "night": (hour("ts") <= rules.last_night_hour).cast("int"),
    }
    labelled = tx.filter(is_labelled()).withColumns(derived_cols)
    deduplicated = distinct_transactions(labelled, *ATTRIBUTES, "is_fraud")
    patterns = materialize(
        deduplicated.groupBy(*ATTRIBUTES).agg(*fraud_measures(*COUNT_MEASURES))
    )

    frauds = col("fraud_count")
    tx_count = col("tx_count")
    frequent_rules = _frequent_rules(patterns, min_frauds)
    strong_rules = materialize(
        frequent_rules.filter(
            (frauds >= min_frauds) & (frauds >= min_precision * tx_count)
        )
    )

    proper_subsets = _explode_attribute_subsets(strong_rules).filter(
        col("part") != _non_null_attribute_mask()
    )
    subrules = proper_subsets.select(
        *_masked_attributes(), struct(*ATTRIBUTES).alias("whole")
    )
    redundant_rules = lookup(subrules, strong_rules, *ATTRIBUTES, how="semi").select(
        "whole.*"
    )
    metrics = alias_columns(
        precision=frauds / tx_count,
        recall=frauds / patterns.agg(F.sum(frauds)).scalar(),
    )
    minimal_rules = lookup(strong_rules, redundant_rules, *ATTRIBUTES, how="anti")
    return minimal_rules.select(
        *ATTRIBUTES,
        bit_count(_non_null_attribute_mask()).alias("rule_size"),
        *COUNT_MEASURES,
        *metrics
    )


def _frequent_rules(patterns: DataFrame, min_frauds: int) -> DataFrame:
    """Return every rule that matches at least ``min_frauds`` frauds, with its counts.

    Candidates are expanded one attribute at a time: each yields a wildcard (null) branch, plus a
    branch with its value if the conditions so far still match enough frauds. Adding conditions
    never increases the fraud count, so pruning loses no frequent rule.
    """
    attribute_order = [
        *_MANY_VALUED,
        *(name for name in ATTRIBUTES if name not in _MANY_VALUED),
    ]
    candidates = patterns
    for depth, name in enumerate(attribute_order, 1):
        frauds = F.sum("fraud_count").over(Window.partitionBy(*attribute_order[:depth]))
        is_frequent = isnotnull(name) & (frauds >= min_frauds)
        branches = when(is_frequent, array(lit(None), name)).otherwise(array(lit(None)))
        expanded = candidates.withColumn(name, branches).withColumn(name, explode(name))
        candidates = expanded.groupBy(*ATTRIBUTES).agg(
            *roll_up_measures(*COUNT_MEASURES)
        )
    return candidates.filter(_non_null_attribute_mask() != 0)


def _non_null_attribute_mask() -> Column:
    """Return a bitmask of the non-null attributes."""
    return sum(
        flag(isnotnull(name)) * (1 << bit) for bit, name in enumerate(ATTRIBUTES)
    )


def _explode_attribute_subsets(rows: DataFrame) -> DataFrame:
    """Emit each row once per non-empty subset of its non-null attributes, as bitmask ``part``."""
    subset_mask = explode(sequence(lit(1), lit((1 << len(ATTRIBUTES)) - 1)))
    return rows.withColumn("part", subset_mask).filter(
        _non_null_attribute_mask().bitwiseAND(col("part")) == col("part")
    )


def _masked_attributes() -> list[Column]:
    """Return the attribute columns, with those outside the ``part`` bitmask set to null."""
    bit_checks = [bit_get("part", lit(bit)) == 1 for bit in range(len(ATTRIBUTES))]
    return [
        when(is_set, col(name)).alias(name)
        for is_set, name in zip(bit_checks, ATTRIBUTES)
    ]
