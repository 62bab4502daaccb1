"""Tables by key that a stream keeps current, batch by batch.

Keys are dealt out to buckets by hash.  A batch reads and writes only the buckets that hold its keys, as
``version=<batch>/bucket=<number>``; the table is the latest version of each bucket.  A batch that is executed
again reads only versions older than itself and overwrites its own, so it changes nothing.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _folder(spark: SparkSession, path: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def numbered(spark: SparkSession, root: str, name: str) -> list[int]:
    """The numbers of all folders ``<name>=<number>`` in ``root``, ascending."""
    files, path = _folder(spark, root)
    names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
    return sorted(int(m[1]) for m in (re.fullmatch(rf"{name}=(\d+)", n) for n in names) if m)


def finished(spark: SparkSession, root: str, name: str) -> list[int]:
    """As ``numbered``, but only folders that were written to the end."""
    done = lambda number: _folder(spark, posixpath.join(root, f"{name}={number}", "_SUCCESS"))
    return [n for n in numbered(spark, root, name) for files, path in [done(n)] if files.exists(path)]


class KeyedState:
    """A table below ``root``, whose rows belong to a ``key``.

    A bucket is written by one task, so choose ``buckets`` by the size that the table will have.  Their number is
    fixed with the first version; later on the argument has no effect.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 64):
        self.spark, self.key = spark, key
        self.buckets = next(iter(numbered(spark, root, "buckets")), buckets)
        self.root = posixpath.join(root, f"buckets={self.buckets}")
        self._written: dict[int, set[int]] = {}  # buckets of each version that this run wrote and hasn't removed

    def _latest(self, before: int | None) -> dict[int, int]:
        """The latest version of each bucket."""
        found = {}
        for version in finished(self.spark, self.root, "version"):
            if before is None or version < before:
                found |= dict.fromkeys(numbered(self.spark, posixpath.join(self.root, f"version={version}"), "bucket"), version)
        return found

    def _path(self, version: int, bucket: int) -> str:
        return posixpath.join(self.root, f"version={version}", f"bucket={bucket}")

    def read(self, before: int | None = None, buckets: set[int] | None = None) -> DataFrame | None:
        """The table, or some buckets of it, as it was ahead of batch ``before``; None if there are no rows."""
        paths = [self._path(v, b) for b, v in self._latest(before).items() if buckets is None or b in buckets]
        return self.spark.read.option("basePath", self.root).parquet(*paths).drop("version", "bucket") if paths else None

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """The buckets that hold the keys of ``rows``."""
        return {r[0] for r in rows.select(self._bucket()).distinct().collect()}

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def update(self, changes: DataFrame, batch_id: int, merge: Callable[[DataFrame | None, DataFrame], DataFrame], touched: set[int] | None = None) -> None:
        """Write ``merge(rows so far, changes)`` for the buckets that hold keys of ``changes``.

        ``merge`` gets all rows of these buckets and returns them with the changes made.  ``touched`` names the
        buckets where they are known.  Versions that are out of date since the batch before are removed if this
        object wrote them.
        """
        touched = self.buckets_of(changes) if touched is None else touched
        merged = merge(self.read(batch_id, touched), changes).withColumn("bucket", self._bucket())
        path = posixpath.join(self.root, f"version={batch_id}")
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        self._written[batch_id] = touched
        # the batch may be executed again, but none before it
        needed = self._latest(batch_id)
        for version in [v for v in self._written if v < batch_id]:
            outdated = {b for b in self._written[version] if version < needed.get(b, 0)}
            self._written[version] -= outdated
            unused = [self._path(version, b) for b in outdated]
            if not self._written[version]:
                del self._written[version]
                unused = [posixpath.join(self.root, f"version={version}")]
            for folder in unused:
                files, path = _folder(self.spark, folder)
                files.delete(path, True)
