"""Helpers shared by the models that score documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(of: int, column: str = "doc_id") -> Column:
    """A document's fold, 0 to ``of`` - 1, by the CRC-32 of its id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % of


def bounded_sample(rows: DataFrame, most: int, *key: str) -> DataFrame:
    """All rows, or a reproducible sample of about ``most`` of them, chosen by the hash of their key."""
    n = rows.count()
    if n <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(*key), F.lit(1 << 30)) < int(most / n * (1 << 30)))


def isotonic_steps(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing step function of the score that fits the labels best in least squares.

    Returned as mean score and mean label of each step, for interpolation.
    """
    order = np.argsort(scores, kind="stable")
    steps: list[list[float]] = []
    for x, y in zip(scores[order].tolist(), labels[order].tolist()):
        steps.append([x, y, 1.0])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            x2, y2, n2 = steps.pop()
            steps[-1] = [steps[-1][0] + x2, steps[-1][1] + y2, steps[-1][2] + n2]
    table = np.array(steps)
    return table[:, 0] / table[:, 2], table[:, 1] / table[:, 2]
