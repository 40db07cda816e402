"""Spark session construction and the shared working folder."""

from __future__ import annotations

import re
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.types import DoubleType


def build_session(master: str = "local[*]", app: str = "tickframe",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE and no web UI.

    ``shuffle_partitions`` is left to Spark's configuration unless given.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    send_package(spark)
    return spark


def send_package(spark: SparkSession) -> None:
    """Give all workers of a session this package, for those where it isn't installed.

    Sessions from :func:`build_session` have it already.
    """
    package = Path(__file__).parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='tickframe-')}/{package.name}", "zip", package.parent, package.name)
    spark.sparkContext.addPyFile(archive)


def shared_dir(spark: SparkSession) -> str:
    """Root of the cluster-shared folder for tables, models and checkpoints.

    It is ``spark.checkpoint.dir`` when the session names one, otherwise the
    checkpoint folder set on the context. Only a local session may do without:
    it uses its warehouse folder. Elsewhere a folder on one machine would lose data.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tickframe"


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def materialize(df, name: str):
    """Write ``df`` to a fresh folder under the shared root and read it back.

    This cuts the lineage of an expensive intermediate (the feature panel, say):
    later stages and retries after a lost executor read the written files
    instead of recomputing every window layer.

    Doubles are written plainly. They hardly repeat, so collecting a dictionary of
    them costs more than the rest of the writing and is given up in the end.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    plain = {f"parquet.enable.dictionary#{f.name}": "false" for f in df.schema.fields if f.dataType == DoubleType()}
    df.write.options(**plain).parquet(path)
    return spark.read.parquet(path)
