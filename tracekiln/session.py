"""Spark session setup for standalone runs. The library itself works in any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.app.name": "tracekiln",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single trace job generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, and record serialization is close to this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # AQE regenerates the plan description on every update, which is slow in the default mode.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Config precedence is `settings`, spark-submit, then `DEFAULTS`."""
    conf = SparkConf().setAll(list((settings or {}).items()))
    for key, value in DEFAULTS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
