"""SparkSession setup for the CLI and temporary per-job configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

SETTINGS = {
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep streaming state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    # Capturing the Python call site of every column slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The application has only one session, and compiles faster without a per-session class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings and any ``overrides``.

    These settings do not affect results, so the library also works with your own session.
    """
    config = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


@contextmanager
def capped_sizes(spark: SparkSession, limits: Mapping[str, int]) -> Iterator[None]:
    """Cap byte-size settings at ``limits`` and restore the original values on exit.

    The caps also apply to queries on other threads sharing the session, but do not affect results.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    original_config = {key: spark.conf.get(key) for key in limits}
    try:
        for key, limit in limits.items():
            spark.conf.set(key, min(limit, parse_bytes(original_config[key])))
        yield
    finally:
        for key, size in original_config.items():
            spark.conf.set(key, size)
