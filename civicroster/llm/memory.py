"""Limit native memory growth on the driver in jobs that plan many queries."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

_DIAGNOSTICS = "com.sun.management:type=DiagnosticCommand"


def release_native_memory(spark: SparkSession) -> None:
    """Release native memory freed by the driver JVM to the operating system.

    Query planning and compilation allocate off-heap memory on many threads. The C allocator retains
    it afterwards, so it still counts against the container's limit and garbage collection cannot
    reclaim it. Equivalent to ``jcmd System.trim_native_heap``; a no-op if the JVM lacks it.
    """
    java = spark._jvm.java
    mbean_server = java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # Py4J cannot access the implementation class, so look up the method on its public interface.
    methods = java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    arguments = spark.sparkContext._gateway.new_array(java.lang.Object, 4)
    arguments[0] = spark._jvm.javax.management.ObjectName(_DIAGNOSTICS)
    arguments[1] = "systemTrimNativeHeap"
    try:
        invoke_method.invoke(mbean_server, arguments)
    except Py4JJavaError as error:
        log.debug("freed native memory stays with the JVM: %s", error)
