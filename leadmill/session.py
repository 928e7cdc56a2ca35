"""Spark session setup for the CLI. None of these settings affect results."""

from pyspark.sql import SparkSession

# Settings that Spark reads only at startup. A run generates a few hundred classes; a codegen cache
# that fits them all lets later runs of a backfill or stream skip almost all compilation. Spark also
# regenerates the plan description after every stage, which the simple explain mode makes cheap.
STATIC_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings that spark-submit may override.
DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def get_session() -> SparkSession:
    """Return the active session unchanged, or create one with this module's settings."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    spark = (
        SparkSession.builder.appName("leadmill").config(map=STATIC_CONFIG).getOrCreate()
    )
    sc = spark.sparkContext
    defaults = dict(DEFAULT_CONFIG)
    if sc.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    for key, value in defaults.items():
        if not sc.getConf().contains(key):
            spark.conf.set(key, value)
    return spark
