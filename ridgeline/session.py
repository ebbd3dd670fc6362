"""Session helpers: the shared work folder and shipping this package to workers."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_SHIPPED_FLAG = "ridgeline.shipped"
_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_DEFAULT = str(64 << 20)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is the folder given to ``setCheckpointDir`` or named in
    ``spark.checkpoint.dir``.  A session on a ``local`` master that names none
    gets a temporary folder of its own; elsewhere executors would not share
    one, so that is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError(f"{_CHECKPOINT_KEY} must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="ridgeline-ckpt-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/ridgeline-work/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def written(df: DataFrame, name: str, **options: str | int) -> DataFrame:
    """Write ``df`` as Parquet into a fresh work folder and read it back: lineage ends there.

    ``options`` go to the writer.
    """
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make ``ridgeline`` importable in Python workers (Arrow and pandas UDFs).

    The package is zipped once per session into the shared folder and added
    with ``addPyFile``; executors fetch it from there.  Arrow batches are held
    to 2 MB, so that long texts fill neither workers nor executors, unless the
    session has a batch size of its own.
    """
    if spark.conf.get(_BATCH_KEY).removesuffix("b") == _BATCH_DEFAULT:
        spark.conf.set(_BATCH_KEY, "2m")
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = work_dir(spark, "pyfiles")
    if "://" in target and not target.startswith("file:"):
        local = tempfile.mkdtemp(prefix="ridgeline-zip-")
    else:
        local = target.removeprefix("file:")
    zpath = os.path.join(local, "ridgeline.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    spark.sparkContext.addPyFile(zpath)
    spark.conf.set(_SHIPPED_FLAG, "true")


def checkpointed(df, eager: bool = True):
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=eager)
