"""Where jobs keep their own files: the cluster's shared checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can reach (HDFS,
S3, ...). Jobs that need a scratch location (fetched files, default load targets,
stream checkpoints) make a fresh sub-folder of it for each run. Nothing here falls
back to a machine-local temporary folder: a session without the setting is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location all executors can read and write"
        )
    return configured.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no other run uses: ``<shared>/farebox/<name>-<id>``."""
    return f"{shared_dir(spark)}/farebox/{name}-{uuid.uuid4().hex[:12]}"


def new_table_name(name: str) -> str:
    """A catalog table name that no other run uses."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


_shipped: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package: str = "farebox") -> None:
    """Makes ``package`` importable by the Python workers (the ``--py-files`` mechanism).

    Jobs that run Python inside tasks call this first, so they also work where the
    package is imported on the driver only. The package folder is zipped in memory once
    per application, written to the shared folder and added with
    ``SparkContext.addPyFile``; where the package is already installed on the workers
    this is harmless.
    """
    import importlib
    import io
    import os
    import zipfile

    from farebox.sources.fetch import filesystem_path

    sc = spark.sparkContext
    key = (sc.applicationId, package)
    if key in _shipped:
        return
    module = importlib.import_module(package)
    folder = os.path.dirname(os.path.abspath(module.__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for root, dirs, files in os.walk(folder):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".pyc"):
                    continue
                path = os.path.join(root, name)
                archive.write(path, os.path.relpath(path, os.path.dirname(folder)))
    target = f"{new_work_path(spark, 'pyfiles')}/{package}.zip"
    fs, inner = filesystem_path(target)
    fs.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(inner) as out:
        out.write(buffer.getvalue())
    sc.addPyFile(target)
    _shipped.add(key)
