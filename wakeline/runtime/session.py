"""SparkSession setup with tuned defaults. None of these settings affect job results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression triples the JVM calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Adaptive query execution regenerates the plan description after every stage, even with the Spark UI disabled.
    "spark.sql.ui.explainMode": "simple",
    # The jobs add no JARs. With a shared class loader and a larger codegen cache, generated code is compiled once
    # instead of for every stream and step.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_RUNTIME_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Keep state off-heap, because the live fleet state holds a row for every vessel ever seen.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    app_name: str = "wakeline", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``overrides`` take precedence over this module's defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_CONFIG, **(overrides or {})})
        .getOrCreate()
    )
    for key, value in _RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
