"""Distribute this package to the executors, for tasks that call its Python code."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tieout.sources.scratch import create_work_dir

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all executors, including those added later.

    The sources are shipped once per application, as a zip in the shared work directory. A package
    that was itself loaded from an archive (``--py-files``) is already on the executors.
    """
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
                )
        work_dir = create_work_dir(spark, "code")
        zip_location = work_dir / f"{work_dir.name}.zip"
        zip_location.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_location.path)
        _shipped_contexts.add(spark.sparkContext)
