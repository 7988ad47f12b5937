"""A lasting SQL table of the current rows, which any session can query while an ingest changes it.

Readers query a catalog view. Behind it, every version of the table is an external table whose
partitions point to folders of rows; a new version rewrites only the partitions that its writes fall
into and takes over the folders of all others. The last step of a change replaces the view, so a
reader sees each batch wholly or not at all, and a change that fails half-way is never seen.

Rows are partitioned by the UTC day of their key's second (``none`` without one), which, unlike the
time text, is the same for all writes of a key. A table has one writer at a time. Files of replaced
partitions stay where they are, since readers may still be using them.

The view lasts as long as the session's catalog: with a metastore, across applications.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devicelake.functions.text import rowkey_second, utc_day
from devicelake.operators.upsert import MULTI_TOPIC_ORDER, latest_writes
from devicelake.sources.store import WRITE_ROW
from devicelake.sources.tables import STORED_COLUMNS

KEY_DAY = "key_day"
FOLDERS = T.StructType([T.StructField(KEY_DAY, T.StringType()), T.StructField("folder", T.StringType())])
# Version tables that stay in the catalog beside the current one, for queries planned before a change.
KEPT_VERSIONS = 20
_PARTITIONS_PER_STATEMENT = 500


def key_day(rowkey: Column) -> Column:
    return F.coalesce(utc_day(rowkey_second(rowkey)).cast("string"), F.lit("none"))


class SharedTable:
    """The table ``name`` (in the current database unless it names one), with its files under ``location``."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark, self.location = spark, location.rstrip("/")
        self.name = name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"

    def _properties(self) -> dict[str, str]:
        if not self.spark.catalog.tableExists(self.name):
            return {}
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}

    def _folders(self, properties: dict[str, str]) -> dict[str, str]:
        """Folder of every partition of the current version; there is one for each day."""
        if "devicelake.folders" not in properties:
            return {}
        return dict(map(tuple, self.spark.read.schema(FOLDERS).parquet(properties["devicelake.folders"]).collect()))

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` (stored columns, with their record order where they have it) the whole table."""
        self._switch(rows, {}, self._properties())

    def merge(self, writes: DataFrame) -> None:
        """Upsert ``writes`` (stored columns and record order), last write per key winning. Merging
        the same writes again changes nothing."""
        properties = self._properties()
        folders = self._folders(properties)
        days = [r[0] for r in writes.select(key_day(F.col("rowkey")).alias("d")).distinct().collect()]
        if not days:
            return
        held = [folders.pop(d) for d in days if d in folders]
        current = writes.sparkSession.read.schema(WRITE_ROW).parquet(*held) if held else None
        self._switch(latest_writes(current, writes, MULTI_TOPIC_ORDER), folders, properties)

    def _switch(self, rows: DataFrame, folders: dict[str, str], properties: dict[str, str]) -> None:
        """Write ``rows`` as new partitions beside the ``folders`` that stay, then show both in one step."""
        version = uuid.uuid4().hex[:12]
        order = [F.col(c) if c in rows.columns else F.lit(None).cast(WRITE_ROW[c].dataType).alias(c) for c in MULTI_TOPIC_ORDER]
        new = rows.select(*STORED_COLUMNS, *order, key_day(F.col("rowkey")).alias(KEY_DAY))
        at = f"{self.location}/rows-{version}"
        new.hint("rebalance", KEY_DAY).write.partitionBy(KEY_DAY).parquet(at)
        written = self.spark.read.schema(T.StructType([*WRITE_ROW.fields, FOLDERS[KEY_DAY]])).parquet(at)
        days = [r[0] for r in written.select(KEY_DAY).distinct().collect()]
        folders = folders | {d: f"{at}/{KEY_DAY}={d}" for d in days}

        listed = f"{self.location}/folders-{version}"
        self.spark.createDataFrame(list(folders.items()), FOLDERS).coalesce(1).write.parquet(listed)
        table, columns = f"{self.name}_{version}", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in WRITE_ROW.fields)
        self.spark.sql(f"CREATE TABLE {table} ({columns}, {KEY_DAY} STRING) USING parquet PARTITIONED BY ({KEY_DAY}) LOCATION '{self.location}/table-{version}'")
        parts = [f"PARTITION ({KEY_DAY}='{d}') LOCATION '{f}'" for d, f in sorted(folders.items())]
        for a in range(0, len(parts), _PARTITIONS_PER_STATEMENT):
            self.spark.sql(f"ALTER TABLE {table} ADD " + " ".join(parts[a : a + _PARTITIONS_PER_STATEMENT]))

        versions = [*filter(None, properties.get("devicelake.versions", "").split(",")), version]
        shown = f"'devicelake.folders'='{listed}', 'devicelake.versions'='{','.join(versions[-KEPT_VERSIONS - 1:])}'"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} TBLPROPERTIES ({shown}) AS SELECT {', '.join(STORED_COLUMNS)} FROM {table}")
        for old in versions[: -KEPT_VERSIONS - 1]:  # external tables: their files stay
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}_{old}")
