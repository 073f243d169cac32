"""The stored price table: creation, conversion, constraint checks and loads.

The table has fifteen columns, all NOT NULL, and the key ``(ticker, date)``.
Loads only ever add rows: a feature row is inserted when its key is not yet
stored, and stored rows never change, even where the feed restates a price.

A load is staged first: the batch is converted to the stored types and
written once to a staging folder, so the features behind it are computed
only once.  Every constraint is checked on the staged rows; one violation
fails the whole load before anything reaches the table.  The rows whose keys
are absent from the table are then written out, appended in one Spark write,
and the staged batch is removed.  A rerun after a stop (at any point) skips the
keys that made it in and appends the rest, so the table ends as if loaded
once.  One writer per table is assumed.

Spark does not enforce keys, NOT NULL or text lengths on a Parquet table, so the
table states them in its properties and every load checks them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlab.functions.columns import (
    decimal_out_of_range,
    extreme_rows,
    is_missing,
    to_stored_decimal,
    to_stored_volume,
)
from barlab.schema import (
    DECIMAL_COLUMNS,
    KEY,
    STORED_COLUMNS,
    STORED_SCHEMA,
    TICKER_MAX_CHARS,
    stored_type_name,
)
from barlab.session import run_folder, work_folder

# Table properties that state what Parquet tables cannot declare.
KEY_PROPERTY = "barlab.key"
NOT_NULL_PROPERTY = "barlab.not_null"
TICKER_LENGTH_PROPERTY = "barlab.ticker_max_chars"

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]{0,127}$")


class LoadRejected(Exception):
    """A batch broke a stored-table constraint; nothing was written."""

    def __init__(self, violations: int, sample: list) -> None:
        super().__init__(f"{violations} constraint violations, e.g. {sample}")
        self.violations = violations
        self.sample = sample


def conform_to_table(features: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The fifteen stored columns in stored types; extra columns go, but for ``keep``.

    Prices and indicators become DECIMAL(12,4) rounded half away from zero,
    volume a BIGINT rounded half to even.  Values that cannot be stored (NULL,
    NaN, infinities, magnitudes of 1e8 or more) become NULL, which the
    constraint check then reports.
    """
    cols = []
    for f in STORED_SCHEMA.fields:
        if f.name in DECIMAL_COLUMNS:
            cols.append(to_stored_decimal(f.name).alias(f.name))
        elif f.name == "volume":
            cols.append(to_stored_volume("volume").alias("volume"))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return features.select(*cols, *keep)


def check_constraints(features: DataFrame) -> DataFrame:
    """Every constraint a feature batch breaks: ``ticker, date, column_name, problem``.

    ``null`` for a NULL or NaN value, ``too_long`` for a ticker over 10
    characters, ``out_of_range`` for infinities and values that round to 1e8
    or more (or, for volume, beyond BIGINT).  Empty means the batch may load.
    """
    types = {f.name: f.dataType for f in features.schema.fields}
    problems = []
    for f in STORED_SCHEMA.fields:
        c = F.col(f.name)
        cond = F.when(is_missing(c, types.get(f.name)), F.lit("null"))
        if f.name == "ticker":
            cond = cond.when(F.char_length(c) > TICKER_MAX_CHARS, F.lit("too_long"))
        elif f.name in DECIMAL_COLUMNS:
            cond = cond.when(decimal_out_of_range(c), F.lit("out_of_range"))
        elif f.name == "volume":
            cond = cond.when(to_stored_volume(c).isNull(), F.lit("out_of_range"))
        problems.append(F.struct(F.lit(f.name).alias("column_name"), cond.alias("problem")))
    exploded = features.select("ticker", "date", F.explode(F.array(*problems)).alias("p"))
    return exploded.where(F.col("p.problem").isNotNull()).select(
        "ticker", "date", "p.column_name", "p.problem"
    )


def stored_violations(staged: DataFrame) -> DataFrame:
    """Staged (converted) rows that cannot be stored: a NULL anywhere or a long ticker."""
    bad = F.char_length("ticker") > TICKER_MAX_CHARS
    for c in STORED_COLUMNS:
        bad = bad | F.col(c).isNull()
    return staged.where(bad)


@dataclass
class LoadResult:
    appended: DataFrame


class PriceTable:
    """A stored price table registered in the session catalog over a Parquet folder."""

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        if not _IDENTIFIER.match(name):
            raise ValueError(f"not a plain table name: {name!r}")
        self.spark = spark
        self.name = name
        self.location = location

    def create_if_absent(self) -> None:
        """Creates the table if it does not exist; an existing one is kept as it is."""
        columns = ", ".join(
            f"`{f.name}` {stored_type_name(f)}" for f in STORED_SCHEMA.fields
        )
        location = self.location.replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{self.name}` ({columns}) USING parquet LOCATION '{location}' "
            f"TBLPROPERTIES ('{KEY_PROPERTY}' = '{','.join(KEY)}', "
            f"'{NOT_NULL_PROPERTY}' = '{','.join(STORED_COLUMNS)}', "
            f"'{TICKER_LENGTH_PROPERTY}' = '{TICKER_MAX_CHARS}')"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*STORED_COLUMNS)

    def properties(self) -> dict[str, str]:
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES `{self.name}`").collect()}

    def schema_rows(self) -> DataFrame:
        """The table's columns as it declares them: ``position, column_name, data_type,
        nullable, in_key``."""
        declared = self.properties()
        key = declared.get(KEY_PROPERTY, "").split(",")
        not_null = declared.get(NOT_NULL_PROPERTY, "").split(",")
        rows = [
            (i + 1, f.name, stored_type_name(f), f.nullable and f.name not in not_null, f.name in key)
            for i, f in enumerate(self.spark.table(self.name).schema.fields)
        ]
        return self.spark.createDataFrame(
            rows, "position INT, column_name STRING, data_type STRING, nullable BOOLEAN, in_key BOOLEAN"
        )

    def insert_if_absent(
        self, batch: DataFrame, *, converted: bool = False, order: str | None = None
    ) -> LoadResult:
        """Appends the rows of ``batch`` whose key is not stored yet.

        ``batch`` holds feature rows (or, with ``converted``, rows already in
        stored types).  Raises ``LoadRejected`` and writes nothing if any row
        breaks a constraint.  Keys repeated within the batch land once: the row
        with the smallest ``order`` (a column of ``batch``), or any one without it.
        """
        self.create_if_absent()
        with work_folder(self.spark, f"{self.name}-staging") as staging:
            staged = self._checked(batch, staging, converted, order)
            first = extreme_rows(staged, KEY, order) if order else staged.dropDuplicates(KEY)
            fresh = first.select(*STORED_COLUMNS).join(self.read().select(*KEY), KEY, "left_anti")
            folder = run_folder(self.spark, f"{self.name}-appended")
            fresh.write.parquet(folder)
        appended = self.spark.read.schema(STORED_SCHEMA).parquet(folder).select(*STORED_COLUMNS)
        self.append(appended)
        return LoadResult(appended)

    def append(self, rows: DataFrame) -> None:
        """Adds checked rows with new keys in one Spark write."""
        rows.write.insertInto(self.name)

    def replace_tickers(self, tickers: DataFrame, batch: DataFrame) -> None:
        """Puts the feature rows ``batch`` in place of all rows of ``tickers``, or changes nothing.

        The table's new content is written to a new folder beside the old one, and
        the catalog is then pointed to it, so readers see the old rows or the new
        ones.  The old folder is left to its owner.  Raises ``LoadRejected`` if any
        row breaks a constraint.
        """
        self.create_if_absent()
        with work_folder(self.spark, f"{self.name}-staging") as staging:
            staged = self._checked(batch, staging, False, None)
            others = self.read().join(tickers.select("ticker"), "ticker", "left_anti").select(*STORED_COLUMNS)
            folder = f"{self.location.rstrip('/')}-{uuid.uuid4().hex}"
            others.unionByName(staged).write.parquet(folder)
        point_table_to(self.spark, self.name, folder)
        self.location = folder

    def _checked(self, batch: DataFrame, staging: str, converted: bool, order: str | None) -> DataFrame:
        """``batch`` in stored types, written to ``staging`` and read back, if all of it may be stored."""
        extra = [order] if order else []
        rows = batch if converted else conform_to_table(batch, keep=extra)
        rows.select(*STORED_COLUMNS, *extra).write.parquet(staging)
        staged = self.spark.read.parquet(staging)
        bad = stored_violations(staged)
        sample = bad.limit(5).collect()
        if sample:
            raise LoadRejected(bad.count(), [tuple(r) for r in sample])
        return staged


def point_table_to(spark: SparkSession, name: str, folder: str) -> None:
    """Makes the existing table ``name`` read the Parquet files of ``folder``."""
    location = folder.replace("'", "\\'")
    spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
