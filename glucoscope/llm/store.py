"""Intermediate tables in the cluster's shared folder, and folds of a key."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucoscope.session import configure


def table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one Parquet table."""
    configure(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet").select(*columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    What follows starts from files that every executor can read, so a lost executor
    costs no recomputation of the steps before.
    """
    spark = configure(df.sparkSession)
    path = f"{spark.sparkContext.getCheckpointDir()}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_in_turn(frames: Iterable[DataFrame], name: str) -> DataFrame:
    """Write one frame after the other, all of one schema, and read them back as one table.

    The next frame is only asked for when the last one is written, so whatever a frame holds on
    the driver is there for one frame at a time.
    """
    path = schema = None
    for n, df in enumerate(frames):
        spark = configure(df.sparkSession)
        path = path or f"{spark.sparkContext.getCheckpointDir()}/llm/{name}-{uuid.uuid4().hex}"
        schema = df.schema
        df.write.parquet(f"{path}/turn={n}")
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def in_blocks(df: DataFrame, rows: int, name: str) -> Iterator[pa.Table]:
    """All rows of ``df`` on the driver, about ``rows`` of them at a time, one block at least.

    A hash of the whole row picks its block, so ``df`` should hold no row over and over.
    """
    whole = stored(df, name)
    blocks = whole.count() // rows + 1
    if blocks == 1:
        yield whole.toArrow()
        return
    path = f"{df.sparkSession.sparkContext.getCheckpointDir()}/llm/{name}-{uuid.uuid4().hex}"
    block = F.pmod(F.xxhash64(*whole.columns), F.lit(blocks)).cast("int")
    whole.withColumn("_block", block).repartition("_block").write.partitionBy("_block").parquet(path)
    dealt = df.sparkSession.read.parquet(path)
    for b in range(blocks):
        yield dealt.where(F.col("_block") == b).select(*whole.columns).toArrow()


def unused(df: DataFrame, name: str) -> str:
    """The name, with underscores in front if ``df`` already has such a column in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def fold(key: str, folds: int) -> Column:
    """CRC-32 of the key's decimal text modulo ``folds``; a null key counts as an empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds
