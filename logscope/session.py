"""Session settings and the shared folder that jobs write to.

Jobs that write files (sinks, stream checkpoints, merged report tables) put
them under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``
(or, in a local session without one, a folder in its warehouse).
On a cluster that folder is on shared storage, so a lost executor or a
restarted driver still finds what was written.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import SparkSession

# Settings a job of this library expects; callers building their own session
# can pass them to the builder.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Reading partitioned output back must keep '01' as text.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    # The 85-column parse generates one very large method; the JVM does not
    # compile methods over 8000 bytes, so such a stage runs faster without
    # whole-stage codegen (measured: a third less time for the parse).
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A user's events within one task are put together before they are sent on.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def build_session(master: str | None = None, app_name: str = "logscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def require_local(spark: SparkSession, missing: str) -> None:
    """Fail on a cluster, where the default of ``missing`` would be one machine's disk."""
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError(f"{missing} must be given on a cluster ({master}): its default is a local folder")


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    This is the SparkContext's checkpoint folder: the folder named by
    ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``) plus a
    subfolder of this application, so two applications sharing the setting
    never write into each other's outputs or databases.  A local session
    that names no folder gets one inside its warehouse; on a cluster, where
    that may be one machine's disk, the setting is required.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        require_local(spark, "spark.checkpoint.dir")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(f"{warehouse.rstrip('/')}/_logscope_checkpoints")
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def local_path(uri: str) -> str:
    """A ``file:`` URI as a plain local path; other paths unchanged."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder path under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/logscope/{job}/{uuid.uuid4().hex}"


def ship_with_tasks(*functions: object) -> None:
    """Send this library's Python functions to executors by value.

    Per-partition Python code (key-value publishing, partition transforms)
    is pickled with its task; registering the defining module by value
    means executors run it even where the package is not installed.
    """
    from pyspark import cloudpickle

    for fn in functions:
        module = sys.modules.get(getattr(fn, "__module__", "") or "")
        if module is not None and module.__name__.split(".")[0] == __name__.split(".")[0]:
            cloudpickle.register_pickle_by_value(module)
