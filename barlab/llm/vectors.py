"""What the embedding operators share: reading vectors from Spark and choosing the usable ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Distinct rows ``vec_id, v`` (doubles) that can be compared.

    Rows without an id and vectors that are null, empty, zero or hold a null or
    non-finite component are left out, and so are those of another length than most.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where("vec_id is not null and size(v) > 0")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite & F.exists("v", lambda x: x != 0))
    length = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("v") == (length["length"] if length else 0)).dropDuplicates(["vec_id", "v"])


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    if not len(column):
        return np.zeros((0, 0))
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
