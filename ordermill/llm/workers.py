"""Distribute this package to executors for operators that run code in Python workers."""

from __future__ import annotations

import io
import uuid
import zipfile
from importlib.resources import files as package_files

from pyspark.sql import SparkSession

from ordermill.sources import files
from ordermill.sources.scratch import new_scratch_dir

_shipped_app_ids: set[str] = set()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Ship the package source once per application, so executors do not need it installed."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    zip_buffer = io.BytesIO()
    pending = [("ordermill", package_files("ordermill"))]
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += (
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                )
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = f"{new_scratch_dir(spark, 'library')}/ordermill-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    sc.addPyFile(files.qualify_path(spark, path))
    _shipped_app_ids.add(sc.applicationId)
