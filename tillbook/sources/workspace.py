"""Storage locations for intermediate tables and default job output.

Both are under the shared folder set by ``spark.checkpoint.dir``, so they survive executor loss.
"""

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.filesystem import escape_glob, create_temporary_folder, join_path

_log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for this run of ``job_name``."""
    if output_dir is None:
        output_dir = join_path(
            get_shared_folder(spark), "tillbook-output", job_name, uuid.uuid4().hex
        )
    _log.info("%s writes to %s", job_name, output_dir)
    return str(output_dir)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared scratch folder that is deleted when the application exits."""
    return create_temporary_folder(
        spark, join_path(get_shared_folder(spark), "tillbook-scratch")
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table, kept until the application exits, and read it back.

    This truncates the lineage like a checkpoint, but still allows column pruning and gives the
    optimizer accurate size statistics.
    """
    path = join_path(create_scratch_folder(rows.sparkSession), "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
