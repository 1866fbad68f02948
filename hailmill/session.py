"""SparkSession helpers and recommended defaults. No job depends on these defaults."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one set by the launcher."""
    builder = SparkSession.builder.appName("hailmill").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the ones this call changed on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    conf_to_restore = {
        key: value for key, value in original_conf.items() if value != settings[key]
    }
    try:
        for key in conf_to_restore:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in conf_to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
