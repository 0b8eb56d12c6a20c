"""Files and intermediate tables in the shared folder, and deterministic range shards.

Tasks write their files through ``pyarrow.fs``, so the shared folder may be a
mounted path, HDFS or an object store. A file is written under a temporary name
that carries the attempt's own id and renamed only when the whole job has
succeeded; a task that is retried leaves at most an unlisted temporary file.
"""

from __future__ import annotations

import bisect
import uuid
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.session import run_dir


def materialise(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and read it back, which cuts its lineage."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` with its file system's scheme, as Spark reads it: a plain path lies on the cluster's default one."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the plain path of a folder given as a URI."""
    return fs.FileSystem.from_uri(uri)


def temporary_name(name: str) -> str:
    return f"_temporary-{uuid.uuid4().hex}-{name}"


def commit_files(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """Write the files that ``manifest`` makes, then rename them from its column ``temporary`` to ``name``.

    The renames start when all files are written, and run as tasks. Each can be repeated: a file that already bears
    its final name is left as it is. The manifest is then written beside the
    files, and readers take only what it lists.
    """
    def rename(batches):
        files, root = open_folder(folder)
        for batch in batches:
            for old, new in zip(batch["temporary"].to_pylist(), batch["name"].to_pylist()):
                if files.get_file_info(f"{root}/{old}").type != fs.FileType.NotFound:
                    files.move(f"{root}/{old}", f"{root}/{new}")
            yield batch

    path = f"{folder}/manifest"
    manifest = materialise(manifest, "manifest")
    manifest.mapInArrow(rename, manifest.schema).drop("temporary").write.parquet(path)
    return spark.read.parquet(path)


def range_bounds(df: DataFrame, key: str, weight, shard_weight: int, per_shard: int = 200) -> list[int]:
    """Upper-exclusive bounds that cut ``key`` into ranges of about ``shard_weight`` each.

    The bounds cut the weights of a sample into equal sums. It holds the keys
    whose hash is lowest, about ``per_shard`` for each range, so the same rows always give the same ranges, whatever the
    partitioning. Only that sample reaches the driver.
    """
    n, total = df.agg(F.count(key), F.sum(weight)).first()
    shards = -(-(total or 0) // shard_weight)
    if shards < 2:
        return []
    share = min(1.0, shards * per_shard / n)
    position = F.pmod(F.xxhash64(F.lit("range bounds"), key), F.lit(1 << 40))
    sample = sorted(map(tuple, df.where(F.col(key).isNotNull() & (position < int(share * (1 << 40)))).select(
        key, F.coalesce(weight, F.lit(0))).collect()))
    reached = list(accumulate(w for _, w in sample))
    return sorted({sample[bisect.bisect_left(reached, reached[-1] * i // shards)][0] for i in range(1, shards)}) if sample else []


def split_by_range(df: DataFrame, key: str, bounds: list[int]) -> DataFrame:
    """One partition for each range of ``key``, sorted by it; nulls come first. Adds the column ``shard``."""
    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: 0 if pd.isna(k) else bisect.bisect_right(bounds, k)).astype("int32")

    shard = place(key) if bounds else F.lit(0)
    return df.withColumn("shard", shard).repartitionById(len(bounds) + 1, "shard")


def as_table(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)
