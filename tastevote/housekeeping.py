"""Reclaim disk space and memory from completed jobs in a long-running application.

Spark deletes a job's shuffle files and broadcasts only after the driver JVM garbage-collects their references, which
can take half an hour. The driver also retains its peak heap and native memory, and both count against its container's
memory limit. Set `spark.tastevote.housekeeping` to false to disable this cleanup.
"""

from __future__ import annotations

import math
import time

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession


class CleanupScheduler:
    """Throttles driver cleanup so that it takes at most the fraction `time_share` of wall-clock time."""

    def __init__(self, time_share: float = 0.04) -> None:
        self._time_share = time_share
        self._due = -math.inf

    def clean_up(self, spark: SparkSession) -> bool:
        """Run JVM garbage collection and release free memory to the OS, unless throttled. Return whether it ran."""
        start = time.monotonic()
        if start < self._due:
            return False
        spark._jvm.System.gc()
        run_jvm_command(spark, "systemTrimNativeHeap")
        self._due = start + (time.monotonic() - start) / self._time_share
        return True


def run_jvm_command(spark: SparkSession, command: str) -> str | None:
    """Run a JVM diagnostic command and return its output, or None if this JVM does not support it."""
    jvm = spark._jvm
    # Py4J cannot access the MBean server's implementation class, so look up the method on its public interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    args = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    args[0], args[1] = (
        jvm.javax.management.ObjectName("com.sun.management:type=DiagnosticCommand"),
        command,
    )
    try:
        return invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), args
        )
    except Py4JError:
        return None
