"""Session settings the library relies on, and where jobs keep their files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Timestamps are wall-clock UTC values without a zone; JSON documents may repeat
# a key, and the last occurrence wins as in common JSON decoders.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs, also on a session made elsewhere."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that must cut lineage or keep state write below it.  The setting is
    read from the session.  A session without one, such as a local trial, uses a
    folder below its warehouse, which all executors share as well.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/rookery/{purpose}-{uuid.uuid4().hex[:12]}"
