"""Distribute the library to Python workers."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

import starsift
from starsift.sources.filesystem import Location
from starsift.sources.scratch import create_scratch_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable in Python workers, even if it is not installed there."""
    package_dir = Path(starsift.__file__).parent
    with _ship_lock:
        # If the library runs from an archive, ``--py-files`` has already distributed it.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        path = f"{create_scratch_folder(spark, 'library')}/starsift-workers.zip"
        Location(spark, path).write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)
