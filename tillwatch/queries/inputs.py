"""Input readers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.risk import score_transactions
from tillwatch.operators.sales import BY_STORE, valid_sales
from tillwatch.operators.transactions import normalize_transactions
from tillwatch.sources.readers import read_table, table_path


def read_bank_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bank ledger, including duplicates from redeliveries."""
    return read_table(spark, data_dir, "bank_transactions")


def read_scored_bank_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated bank transactions with their risk signals and scores."""
    return score_transactions(
        read_bank_transactions(spark, data_dir),
        read_table(spark, data_dir, "bank_customers"),
    )


def read_card_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the card feed and parse ``ts``, setting invalid timestamps to null."""
    return normalize_transactions(
        read_table(spark, data_dir, "card_transactions"), strict=False
    )


def read_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated monthly sales records for each store, with their totals."""
    return valid_sales(read_table(spark, data_dir, "monthly_sales"), BY_STORE)


def table_paths(data_dir: str, *table_names: str) -> list[str]:
    """Return the paths of the given tables, for use as job inputs."""
    return [table_path(data_dir, table_name) for table_name in table_names]
