"""Cleaning and loading the landed feed as a stream.

The landed feed arrives in ``seq`` order.  A key ``(ticker, date)`` is
decided by its first complete row: kept if it is a valid bar, quarantined as
``invalid`` otherwise; every later row of a decided key is a
``repeated_key``, even if the deciding row came in an earlier micro-batch.

Each micro-batch is classified by the same aggregation as a whole feed and then
joined with the keys that earlier batches decided.  Those are in the two output
tables, so the stream keeps no other state, and only the files that overlap the
batch's dates are read.  ``foreachBatch`` writes into a folder named after the
batch id (overwritten on replay), so a restart resumes from the last committed
batch without loss or duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlab.operators.cleaning import INVALID, REPEATED_KEY, classify_landed
from barlab.plans.features import all_features
from barlab.plans.loads import QUARANTINE_COLUMNS, load_features, write_outcomes
from barlab.schema import BAR_COLUMNS, BAR_SCHEMA, KEY, LANDED_SCHEMA
from barlab.sources.price_table import PriceTable

QUARANTINE_SCHEMA = "seq LONG, batch_id LONG, ticker STRING, date TIMESTAMP_NTZ, reason STRING"
# The folder of each micro-batch within a table; the number is a partition column.
BATCH = "batch"


def read_landed_stream(
    spark: SparkSession, folder: str, pattern: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Landed files of ``folder`` (optionally only names matching ``pattern``) as a
    stream; files are taken in arrival order, ``files_per_batch`` at a time."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _output(spark: SparkSession, folder: str, table: str) -> DataFrame:
    schema = BAR_SCHEMA if table == "cleaned" else QUARANTINE_SCHEMA
    return spark.read.schema(schema).parquet(f"{folder}/{table}")


def _create_outputs(spark: SparkSession, folder: str) -> None:
    """Empty tables, so that both can be read before any bar has landed."""
    for table, schema in (("cleaned", BAR_SCHEMA), ("quarantine", QUARANTINE_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{folder}/{table}/{BATCH}=-1")


def decided_keys(spark: SparkSession, folder: str, before_batch: int) -> DataFrame:
    """Keys decided by earlier batches, each once: kept ones and those with an invalid first row."""
    earlier = F.col(BATCH) < before_batch
    kept = _output(spark, folder, "cleaned").where(earlier)
    invalid = _output(spark, folder, "quarantine").where(earlier & (F.col("reason") == INVALID))
    return kept.select(*KEY).unionByName(invalid.select(*KEY))


def land_batch(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Writes one micro-batch's kept bars and rejected rows into their tables."""
    spark = batch.sparkSession
    classified = classify_landed(batch)
    if batch_id > 0:
        span = batch.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
        decided = decided_keys(spark, folder, batch_id).where(F.col("date").between(span["first"], span["last"]))
        decides = F.col("reason").isNull() | (F.col("reason") == INVALID)
        classified = classified.join(decided.withColumn("_decided", F.lit(True)), KEY, "left").withColumn(
            "reason", F.when(F.col("_decided") & decides, REPEATED_KEY).otherwise(F.col("reason"))
        )
    write_outcomes(classified, f"{folder}/cleaned/{BATCH}={batch_id}", f"{folder}/quarantine/{BATCH}={batch_id}")


def _run(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def streamed_bar_landing(
    spark: SparkSession,
    source: str,
    folder: str,
    *,
    pattern: str | None = None,
    files_per_batch: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Runs the landing stream over everything new in the ``source`` folder.

    Kept bars go to ``folder/cleaned`` and rejected rows, with reasons, to
    ``folder/quarantine``.  Returns both tables as read back.  Run it again when
    more files have landed; it goes on where it ended.
    """
    _create_outputs(spark, folder)
    _run(
        read_landed_stream(spark, source, pattern, files_per_batch),
        lambda batch, batch_id: land_batch(batch, batch_id, folder),
        f"{folder}/_checkpoint",
    )
    return landed_tables(spark, folder)


def landed_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    cleaned = _output(spark, folder, "cleaned").select(*BAR_COLUMNS)
    return cleaned, _output(spark, folder, "quarantine").select(*QUARANTINE_COLUMNS)


def streamed_feature_load(
    spark: SparkSession,
    source: str,
    folder: str,
    table: PriceTable,
    *,
    pattern: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Lands the feed as a stream and, per micro-batch, recomputes the features of
    the tickers that received bars over their whole retained history, then
    inserts the new keys into ``table``.  Returns the table afterwards."""
    table.create_if_absent()
    _create_outputs(spark, folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, batch_id, folder)
        history = _output(spark, folder, "cleaned")
        fresh = history.where(F.col(BATCH) == batch_id).select("ticker").distinct()
        load_features(all_features(history.select(*BAR_COLUMNS).join(fresh, "ticker", "left_semi")), table)

    _run(read_landed_stream(spark, source, pattern, files_per_batch), write, f"{folder}/_checkpoint")
    return table.read()
