"""Working storage that outlives any executor: the folder named in ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flightmill.session import default_settings
from flightmill.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Once a table is written, its upstream shuffle files only waste executor disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared scratch folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
            )
        folder = Folder(spark, f"file:{tempfile.gettempdir()}").create_temporary(
            _generate_unique_name("shared")
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder in shared storage that is deleted on application exit."""
    return Folder(spark, get_shared_folder(spark)).create_temporary(
        _generate_unique_name(purpose)
    )


def _generate_unique_name(purpose: str) -> str:
    return f"flightmill-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize as compressed Parquet, which allows column pruning and predicate pushdown."""
    return _written(rows, create_scratch_folder(rows.sparkSession, "table"))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize_as_parquet`` whose tables are deleted after the block."""
    with Folder(spark, get_shared_folder(spark)).working_subfolder(
        _generate_unique_name("work")
    ) as folder:
        yield lambda rows: _written(rows, folder)


def _written(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}"
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)
