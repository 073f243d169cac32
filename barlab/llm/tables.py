"""Intermediate tables and connected components shared by the operators."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlab.session import run_folder

COUNTERS = 1 << 20
_COUNTER_BLOCKS = 256


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Writes a frame once under the shared checkpoint folder and reads it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    folder = run_folder(frame.sparkSession, purpose)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def shuffle_partitions(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def class_counts(frame: DataFrame, fingerprints: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]) -> np.ndarray:
    """How many of the fingerprints made from a frame fall into each of a fixed number of hash classes.

    The table has the same size for any input, so it can order fingerprints by how rare
    they are, but not tell apart those that share a class.
    """
    width = COUNTERS // _COUNTER_BLOCKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for found in fingerprints(batches):
            total += np.bincount((found & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        if total.any():
            parts = [zlib.compress(p.tobytes(), 1) for p in total.reshape(_COUNTER_BLOCKS, width)]
            yield pa.record_batch([pa.array(range(_COUNTER_BLOCKS), pa.int32()), pa.array(parts, pa.binary())], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[block] = totals.get(block, 0) + np.frombuffer(zlib.decompress(counts), np.int64)
        if totals:
            parts = [np.minimum(t, 2**32 - 1).astype(np.uint32).tobytes() for t in totals.values()]
            yield pa.record_batch([pa.array(list(totals), pa.int32()), pa.array(parts, pa.binary())], ["block", "counts"])

    schema = "block int, counts binary"
    summed = frame.mapInArrow(count, schema).repartition("block").mapInArrow(add, schema)
    table = np.zeros((_COUNTER_BLOCKS, width), np.uint32)
    for block, counts in summed.collect():
        table[block] = np.frombuffer(counts, np.uint32)
    return table.ravel()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node that each linked node reaches: ``node, component``.

    ``links`` holds one row per undirected link.  Each round points every
    node's larger neighbours, then its smaller ones, at the smallest node it
    sees, which turns chains into stars in a logarithmic number of rounds.
    Only minima are aggregated, so a node with very many links is no burden.
    Rows with a null end or with equal ends say nothing and are left out.
    """
    edges = stored(
        links.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") < F.col("v")))
        .distinct(),
        "links",
    )
    seen = None
    while True:
        both = edges.union(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        low = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        large = both.where("u > v").join(low, "v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        low = large.groupBy("v").agg(F.min("u").alias("m"))
        small = (
            large.join(low, "v")
            .select(F.explode(F.array(F.struct("v", F.col("m").alias("u")), F.struct(F.col("u").alias("v"), F.col("m").alias("u")))).alias("e"))
            .select("e.v", "e.u")
            .where("u < v")
            .distinct()
        )
        edges = stored(small, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    ends = edges.groupBy("v").agg(F.min("u").alias("component")).withColumnRenamed("v", "node")
    return ends.union(edges.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct())
