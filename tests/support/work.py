"""Row count metrics for a block of code, collected from the Spark event log."""

from __future__ import annotations

import json
from contextlib import contextmanager
from dataclasses import dataclass


@dataclass
class WorkMetrics:
    read: int = 0
    shuffled: int = 0
    written: int = 0


@contextmanager
def measuring(spark, folder):
    """Yield a WorkMetrics that is populated on exit. The event log is written to `folder`."""
    jvm, spark_context = spark._jvm, spark._jsc.sc()
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    metrics = WorkMetrics()
    spark_context.listenerBus().waitUntilEmpty()
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open(encoding="utf-8") as events:
        for task in filter(
            None, (json.loads(event).get("Task Metrics") for event in events)
        ):
            metrics.read += task["Input Metrics"]["Records Read"]
            metrics.shuffled += task["Shuffle Write Metrics"]["Shuffle Records Written"]
            metrics.written += task["Output Metrics"]["Records Written"]
