"""Keyed tables: pick one row per key, upsert, and versioned snapshots.

A keyed table holds one row per primary key.  Writes are upserts: a row whose
key already exists replaces the stored row, so reloading the same input changes
nothing.  On plain files (no table format with MERGE) an upsert is expressed as
``old LEFT ANTI JOIN new UNION new`` and written as a *new version* of the table,
so the version being read is never overwritten.

Picking the winning row of a key uses ``max``/``min`` over a struct whose first
fields are the ordering columns.  That is an ordinary aggregate, so Spark
combines it map-side before the shuffle: a key holding a third of all rows costs
one row per map task in the exchange, not a third of the data in one reducer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from shopquant.session import list_dirs, path_exists

_WIN = "__winner"


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], *,
                 latest: bool = True) -> DataFrame:
    """One row per key: the row with the greatest (``latest=True``) or least
    ``order`` tuple.  Rows tying on the whole order tuple are broken by the
    remaining columns, so the choice is deterministic.

    The output keeps ``df``'s columns and column order.
    """
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    payload = [c for c in df.columns if c not in keys]
    # An order column that is also a result is stored once.
    named = [o for o in dict.fromkeys(o for o in order if isinstance(o, str)) if o in payload]
    fields = [F.col(o) if isinstance(o, str) and o in named else c.alias(f"__o{i}")
              for i, (o, c) in enumerate(zip(order, order_cols))] + [F.col(c) for c in payload if c not in named]
    agg = F.max if latest else F.min
    picked = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias(_WIN))
    return picked.select(*[F.col(c) if c in keys else F.col(f"{_WIN}.{c}").alias(c) for c in df.columns])


def upsert(base: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``changes`` replace rows of ``base`` with the same key.

    ``changes`` must already hold one row per key (see :func:`pick_per_key`).
    Columns are matched by name; the result has ``base``'s columns.  Adaptive
    execution turns the anti join into a broadcast join when the changes turn
    out to be small at run time, and into a shuffle join otherwise.
    """
    keys = list(keys)
    changes = changes.select(*base.columns)
    kept = base.join(changes.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(changes)


def merge_documents(base: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Partial document upsert: a change supplies some columns of a document.

    Columns present in ``changes`` overwrite the stored ones (a supplied null
    included); columns absent from ``changes`` keep their stored value; a new key
    is inserted with the absent columns null.  ``changes`` holds one row per key.
    """
    supplied = [c for c in changes.columns if c != key]
    b = base.alias("b")
    c = changes.alias("c").withColumn("__supplied", F.lit(True))
    joined = b.join(c, on=key, how="full_outer")
    cols = []
    for col in base.columns:
        if col == key:
            cols.append(F.col(key))
        elif col in supplied:
            cols.append(F.when(F.col("__supplied"), F.col(f"c.{col}")).otherwise(F.col(f"b.{col}")).alias(col))
        else:
            cols.append(F.col(f"b.{col}").alias(col))
    return joined.select(*cols)


# ---------------------------------------------------------------- versioned snapshots

_VERSION = re.compile(r"^version=(\d+)$")


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """The numbers of all fully written versions, in order."""
    out = []
    for name in list_dirs(spark, root):
        m = _VERSION.match(name)
        if m and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(int(m.group(1)))
    return sorted(out)


def next_version(spark: SparkSession, root: str) -> int:
    """A number above every version's, those that a stopped write left unfinished included."""
    return max([int(m.group(1)) for name in list_dirs(spark, root) if (m := _VERSION.match(name))], default=0) + 1


def current_version(spark: SparkSession, root: str) -> int | None:
    """The newest fully written version of a keyed table, or None."""
    v = complete_versions(spark, root)
    return v[-1] if v else None


def read_keyed(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The current version of a keyed table (None when nothing was written yet)."""
    v = current_version(spark, root)
    if v is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root}/version={v:06d}")


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of a keyed table and return its path.

    The previous version stays untouched, so a job may read it while writing the
    next one; readers switch once the new folder carries its ``_SUCCESS`` marker.
    """
    path = f"{root}/version={next_version(df.sparkSession, root):06d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def upsert_table(spark: SparkSession, root: str, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``changes`` into the keyed table at ``root`` as a new version and
    return the new version as a DataFrame.  An empty table starts from ``changes``."""
    base = read_keyed(spark, root, changes.schema)
    merged = changes if base is None else upsert(base, changes, keys)
    path = write_version(merged, root)
    return spark.read.parquet(path)


class BucketedTable:
    """A keyed table whose versions are stored in buckets of the key, sorted by it.

    A load joins the changes to the stored rows bucket by bucket, so only the changes
    are shuffled; the stored side is read, merged and written where it lies.  Every
    version is a new folder under ``root``, which counts once it is complete.  All
    versions of a table need the same number of buckets; one per few hundred megabytes
    of rows keeps a bucket's merge within a task.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str, buckets: int = 200):
        self.spark, self.root, self.schema, self.key, self.buckets = spark, root.rstrip("/"), schema, key, buckets

    def _name(self, version: int) -> str:
        return f"keyed_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}_{version}"

    def read(self, version: int | None = None) -> DataFrame:
        """The current or a given version; empty before the first load."""
        version = version or current_version(self.spark, self.root)
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        name = self._name(version)
        if not self.spark.catalog.tableExists(name):        # written by an earlier session
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema)
            self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) "
                           f"INTO {self.buckets} BUCKETS LOCATION '{self.root}/version={version:06d}'")
        return self.spark.table(name)

    def merged(self, changes: DataFrame) -> DataFrame:
        """The stored rows with those of ``changes``, which has one row per key, in their place or added."""
        if current_version(self.spark, self.root) is None:
            return changes.select(self.schema.names).repartition(self.buckets, self.key)
        return merge_documents(self.read(), changes.select(self.schema.names), self.key)

    def upsert(self, changes: DataFrame, version: int | None = None) -> int:
        """Write the table with ``changes`` as a new version and return its number."""
        version = version or next_version(self.spark, self.root)
        # Fewer partitions than buckets would put several buckets' rows in one task.
        (self.merged(changes).write.bucketBy(self.buckets, self.key).sortBy(self.key)
         .option("path", f"{self.root}/version={version:06d}").saveAsTable(self._name(version)))
        return version


def reset_table(spark: SparkSession, name: str, schema, root: str) -> DataFrame:
    """Drop and recreate the Parquet table ``name`` empty: an empty new version
    of the keyed table at ``root`` is written and the table points at it.  The
    catalog entry is dropped; earlier versions' files are left in place."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    path = write_version(spark.createDataFrame([], schema), root)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{path}'")
    return spark.table(name)
