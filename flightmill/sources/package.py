"""Distribution of this package's code to the executors."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

import flightmill
from flightmill.sources.files import Folder
from flightmill.sources.scratch import create_scratch_folder

_SHIPPED_CONTEXTS: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they don't need it installed."""
    sc = spark.sparkContext
    package_dir = Path(flightmill.__file__).parent
    with _SHIP_LOCK:
        # If the package is not a directory, it came from an archive the executors already have.
        if sc in _SHIPPED_CONTEXTS or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        folder = Folder(spark, create_scratch_folder(spark, "code"))
        folder.write_bytes("flightmill-code.zip", buffer.getvalue())
        sc.addPyFile(f"{folder.path}/flightmill-code.zip")
        _SHIPPED_CONTEXTS.add(sc)
