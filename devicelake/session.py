"""Spark session settings and shared work folders.

Every job in this package is a plain DataFrame transformation, so the only session
state it depends on is collected here:

* ``spark.sql.variant.allowDuplicateKeys`` lets the JSON decoders accept objects that
  repeat a key (the last value wins, as the message producers' JSON libraries do).
* Jobs that write (stream sinks, compaction, repaired tables) put their output under
  the shared folder the cluster names in ``spark.checkpoint.dir``; a job never
  invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# SQL settings the decoders and jobs rely on; set on any session they run in.
REQUIRED_SQL_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings recommended for a cluster session; builder() applies them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    **REQUIRED_SQL_CONF,
}


def builder(master: str | None = None, app_name: str = "devicelake", **conf: str):
    """A SparkSession builder with the recommended settings applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the decoders need to an existing session."""
    for k, v in REQUIRED_SQL_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``.

    Falls back to the folder set with ``SparkContext.setCheckpointDir``. Raises when
    neither is set: a job must not write to a machine-local folder on a cluster.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a writing job."""
    return f"{shared_dir(spark)}/devicelake/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas UDFs, applyInPandas).

    Zips the installed package into the shared folder once per session and adds it
    with ``addPyFile``; a cluster where the package is installed on every executor
    needs no shipping, and the extra copy is harmless there.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    import os
    import zipfile

    import devicelake

    root = os.path.dirname(os.path.abspath(devicelake.__file__))
    target = new_run_dir(spark, "pyfiles")
    if "://" in target and not target.startswith("file:"):
        # A distributed file system: the package is expected on the executors.
        _SHIPPED.add(id(sc))
        return
    local = target[len("file:"):] if target.startswith("file:") else target
    local = local.replace("///", "/", 1) if local.startswith("///") else local
    os.makedirs(local, exist_ok=True)
    archive = f"{local}/devicelake.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
