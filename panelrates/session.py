"""SparkSession factories for the CLI and tests. The rest of the library uses the session passed by the caller."""

from pyspark.sql import SparkSession

# Disable the Spark UI and clean up checkpoints once they are no longer referenced.
_SETTINGS = {
    "spark.ui.enabled": False,
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
}


def get_or_create_session() -> SparkSession:
    """Return the active session, or create one from ``spark-submit`` config or site defaults with the UI disabled."""
    builder = SparkSession.builder.appName("panelrates").config(map=_SETTINGS)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def get_local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Get or create a local session with one shuffle partition per core and the Spark UI disabled."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("panelrates")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.sql.session.timeZone", "UTC")
        .config(map=_SETTINGS)
        .config("spark.ui.showConsoleProgress", False)
        # Both features add per-query overhead that is only noticeable on small tables.
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.sql.artifact.isolation.enabled", False)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
