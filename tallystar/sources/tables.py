"""Versioned Parquet tables and the physical layouts the reports use.

Plain Parquet has no ``MERGE``. A :class:`VersionedTable` therefore never
overwrites what it reads: every write goes to a new version folder, and a small
commit marker under ``_versions/`` publishes it once the write has finished.
A range-partitioned table versions each partition on its own, so a merge that
touches two date ranges rewrites only those two. A write that stops before its
marker leaves a folder that no reader looks at, and the next attempt takes a
new number, so retrying never doubles rows. One writer at a time is assumed.

Layout::

    <path>/data/[<part_col>=<k>/]version=<n>/part-*.parquet
    <path>/_versions/<n>.begun    the number is taken
    <path>/_versions/<n>.full     every partition was written
    <path>/_versions/<n>.part     only the partitions present under version n
    <path>/_versions/<n>.without-<part_col>=<k>    ... except this one

The rows of a merge are stored with their status, which ``read`` leaves out.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.mutate import STATUS_COL
from tallystar.operators.spread import task_count

VERSION_COL = "version"
CODEC = "zstd"  # a fifth smaller than Spark's default
COPIES_PER_TASK = 5_000_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _touch(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()


def _list_names(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(hpath, pattern))
    return [] if found is None else [s.getPath().getName() for s in found]


def written_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders under ``path`` whose write has finished."""
    fs, hpath = _fs(spark, path)
    found = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, "*/_SUCCESS"))
    return [] if found is None else [s.getPath().getParent().getName() for s in found]


def range_partition(c: Column | str, bounds: list[int]) -> Column:
    """Partition number ``1 + #(bounds <= c)``: a value equal to a bound goes right."""
    col = F.col(c) if isinstance(c, str) else c
    number = F.lit(1)
    for b in bounds:
        number = number + F.when(col >= F.lit(b), F.lit(1)).otherwise(F.lit(0))
    return number.cast("int")


class VersionedTable:
    """A Parquet table at ``path`` written as numbered versions."""

    def __init__(self, spark: SparkSession, path: str, partition_col: str | None = None):
        self.spark, self.path, self.partition_col = spark, path.rstrip("/"), partition_col

    # -- versions
    def _markers(self) -> list[tuple[int, str]]:
        out = []
        for name in _list_names(self.spark, f"{self.path}/_versions"):
            number, _, kind = name.partition(".")
            if number.isdigit() and kind in ("full", "part"):
                out.append((int(number), kind))
        return sorted(out)

    def exists(self) -> bool:
        return bool(self._markers())

    def latest_version(self) -> int:
        markers = self._markers()
        return markers[-1][0] if markers else 0

    def _claim_version(self) -> int:
        """A number that no write has used, not even one that stopped midway."""
        names = _list_names(self.spark, f"{self.path}/_versions")
        version = 1 + max((int(n) for n in (name.partition(".")[0] for name in names) if n.isdigit()), default=0)
        _touch(self.spark, f"{self.path}/_versions/{version:08d}.begun")
        return version

    def _live_paths(self) -> list[str]:
        markers = self._markers()
        if not markers:
            raise FileNotFoundError(f"no committed version under {self.path}")
        full = max(n for n, kind in markers if kind == "full")
        committed = {n for n, _ in markers if n >= full}
        data = f"{self.path}/data"
        if not self.partition_col:
            return [f"{data}/{VERSION_COL}={max(committed)}"]
        paths, left_out = [], set(_list_names(self.spark, f"{self.path}/_versions", "*.without-*"))
        for part in _list_names(self.spark, data, f"{self.partition_col}=*"):
            versions = [int(v.split("=", 1)[1]) for v in _list_names(self.spark, f"{data}/{part}", "version=*")]
            live = [v for v in versions if v in committed and f"{v:08d}.without-{part}" not in left_out]
            if live:
                paths.append(f"{data}/{part}/{VERSION_COL}={max(live)}")
        return paths

    # -- reading
    def read(self) -> DataFrame:
        """The current rows; partition pruning works on ``partition_col``."""
        return self._read_paths(self._live_paths()).drop(STATUS_COL)

    def read_staged(self, version: int) -> DataFrame:
        """All rows that :meth:`stage` wrote as ``version``, with their status if they have one."""
        data = f"{self.path}/data"
        parts = [f"{part}/" for part in _list_names(self.spark, data, f"{self.partition_col}=*")] if self.partition_col else [""]
        return self._read_paths([f"{data}/{part}{VERSION_COL}={version}" for part in parts
                                 if _list_names(self.spark, f"{data}/{part}", f"{VERSION_COL}={version}")])

    def _read_paths(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.option("basePath", f"{self.path}/data")
        if not paths:
            raise FileNotFoundError(f"no data under {self.path}")
        df = reader.parquet(*paths).drop(VERSION_COL)
        if self.partition_col:
            df = df.withColumn(self.partition_col, F.col(self.partition_col).cast("int"))
        return df

    # -- writing
    def stage(self, df: DataFrame) -> int:
        """Write ``df`` as a version that :meth:`read` leaves out until it is published; returns its number."""
        version = self._claim_version()
        if self.partition_col:
            (df.withColumn(VERSION_COL, F.lit(version))
               .write.mode("append").option("compression", CODEC)
               .partitionBy(self.partition_col, VERSION_COL).parquet(f"{self.path}/data"))
        else:  # a folder of its own, which exists even if ``df`` is empty
            df.write.option("compression", CODEC).parquet(f"{self.path}/data/{VERSION_COL}={version}")
        return version

    def publish(self, version: int, kind: str = "full", without: Iterable[int] = ()) -> int:
        """Make a staged version current: as the whole table (``full``) or for its partitions (``part``), ``without`` some of these."""
        for part in without:
            _touch(self.spark, f"{self.path}/_versions/{version:08d}.without-{self.partition_col}={part}")
        _touch(self.spark, f"{self.path}/_versions/{version:08d}.{kind}")
        return version

    def overwrite(self, df: DataFrame) -> int:
        """Publish ``df`` as the whole table; returns the new version number."""
        return self.publish(self.stage(df))

    def replace_partitions(self, df: DataFrame) -> int:
        """Publish the complete new content of the partitions present in ``df``.

        Partitions absent from ``df`` keep their current version, so only the
        touched ones are rewritten.
        """
        if not self.partition_col:
            return self.publish(self.stage(df))
        return self.publish(self.stage(df), "part")


def write_clustered(df: DataFrame, path: str, keys: list[str], num_partitions: int | None = None) -> None:
    """Store rows in key order: range-partitioned on the keys, sorted within each file."""
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    ranged.sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)


def write_projection(df: DataFrame, path: str, keys: list[str], include: list[str],
                     codec: str = "zstd") -> None:
    """A narrow copy of ``keys + include``, sorted by ``keys`` and compressed with ``codec``."""
    narrow = df.select(*keys, *include)
    (narrow.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.mode("overwrite").option("compression", codec).parquet(path))


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int, path: str) -> None:
    """Save ``df`` as a catalog table bucketed and sorted by ``key`` at ``path``.

    Two tables bucketed the same way on the join key join without a shuffle.
    """
    (df.write.mode("overwrite").format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(table))


def replicate(df: DataFrame, n: int, copy_col: str = "copy") -> DataFrame:
    """Every row ``n`` times with ``copy_col`` = 1..n, generated inside each task.

    The rows are dealt evenly first: a table of few files or row groups would keep few tasks busy.
    """
    copies = F.explode(F.sequence(F.lit(1), F.lit(int(n))))
    return df.repartition(task_count(df, max(1, COPIES_PER_TASK // max(1, int(n))))).select(copies.alias(copy_col), *df.columns)
