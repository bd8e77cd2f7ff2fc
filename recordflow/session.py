"""Session helpers: where jobs put their outputs and lineage cuts.

Jobs never choose a machine-local folder on their own. Outputs that a job writes for
itself (result folders, checkpoints, stored tables) go below the shared folder the
cluster names in ``spark.checkpoint.dir``. Only a local-mode session without that
setting gets a fresh temporary folder, because there every task runs in one JVM on
one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for job outputs, read from the session."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="recordflow-"))
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` writes below the shared folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder + "/rdd-checkpoints")
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/recordflow/{job}/{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for aggregated results that a job both writes and returns: the outputs and the
    returned DataFrame then read the stored result instead of recomputing it from the
    (much larger) input, and a lost executor does not send the job back to the input."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
