"""The stored price table, the snapshot round trip and the landing stream.

Inputs are small frames built here, with odd rows (copies, corrections, NULL
and NaN values, an invalid first arrival followed by a valid one); all values
are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from barlab.operators import cleaning
from barlab.plans import loads
from barlab.schema import FEATURE_SCHEMA, LANDED_SCHEMA
from barlab.session import run_folder
from barlab.sources import readers, snapshot
from barlab.sources.price_table import LoadRejected, PriceTable
from barlab.streaming import landing
from tests.frames import assert_same_rows

D = [dt.datetime(2024, 3, d) for d in range(1, 8)]
NAN = float("nan")


def feature_row(ticker, day, close, rsi=50.0):
    return (ticker, day, close, close + 1, close - 1, close, 1000.0, 1, 0.0, 1.0, 10.0, 2.0, rsi, close, close)


def new_table(spark) -> PriceTable:
    table = PriceTable(spark, f"prices_{uuid.uuid4().hex[:10]}", run_folder(spark, "test-table"))
    table.create_if_absent()
    return table


def stored_closes(table: PriceTable) -> dict:
    return {(r.ticker, r.date): float(r.close) for r in table.read().collect()}


def test_insert_if_absent_adds_only_new_keys(spark):
    table = new_table(spark)
    first = spark.createDataFrame(
        [feature_row("AAA", D[0], 10.0), feature_row("AAA", D[1], 11.0), feature_row("AAA", D[1], 11.0)],
        FEATURE_SCHEMA,
    )
    table.insert_if_absent(first)
    assert stored_closes(table) == {("AAA", D[0]): 10.0, ("AAA", D[1]): 11.0}

    # A restated price for a stored key and a new key repeated within the batch.
    second = spark.createDataFrame(
        [feature_row("AAA", D[1], 99.0), feature_row("BBB", D[1], 5.0), feature_row("BBB", D[1], 6.0)],
        FEATURE_SCHEMA,
    )
    result = table.insert_if_absent(second)
    closes = stored_closes(table)
    assert table.read().count() == 3
    assert closes[("AAA", D[1])] == 11.0
    assert closes[("BBB", D[1])] in (5.0, 6.0)
    assert result.appended.count() == 1

    table.insert_if_absent(second)
    assert table.read().count() == 3


def test_insert_rejects_whole_batch_on_one_bad_row(spark):
    table = new_table(spark)
    batch = spark.createDataFrame(
        [feature_row("AAA", D[0], 10.0), feature_row("AAA", D[1], 11.0, rsi=None)], FEATURE_SCHEMA
    )
    with pytest.raises(LoadRejected):
        table.insert_if_absent(batch)
    assert table.read().count() == 0

    too_long = spark.createDataFrame([feature_row("ABCDEFGHIJK", D[0], 10.0)], FEATURE_SCHEMA)
    with pytest.raises(LoadRejected):
        table.insert_if_absent(too_long)
    huge = spark.createDataFrame([feature_row("AAA", D[2], 1e8)], FEATURE_SCHEMA)
    with pytest.raises(LoadRejected):
        table.insert_if_absent(huge)
    assert table.read().count() == 0


def test_snapshot_round_trip(spark, sf001):
    wide = readers.read_wide_snapshot(spark, readers.table_path(sf001, "wide_snapshot"))
    back = snapshot.long_to_wide(snapshot.snapshot_to_long(wide))
    assert sorted(back.columns) == sorted(wide.columns)
    assert_same_rows(back.select(*wide.columns).toPandas(), wide.toPandas(), rel=0.0, keys=["date"])


def landed_row(seq, batch, ticker, day, o, h, lo, c, v):
    values = [None if x is None else float(x) for x in (o, h, lo, c, v)]
    return (seq, batch, dt.datetime(2024, 4, 1) + dt.timedelta(minutes=seq), ticker, day, *values)


# Three landed files, in arrival order.
FILES = [
    [
        landed_row(1, 1, "AAA", D[0], 10, 11, 9, 10, 100),
        landed_row(2, 1, "AAA", D[1], 10, 12, 9, 11, 100),
        landed_row(3, 1, "BBB", D[0], 5, 4, 6, 5, 10),
        landed_row(4, 1, "BBB", D[1], 5, 6, 4, None, 10),
    ],
    [
        landed_row(1, 1, "AAA", D[0], 10, 11, 9, 10, 100),
        landed_row(5, 2, "AAA", D[1], 10, 12, 9, 11.5, 100),
        landed_row(6, 2, "BBB", D[0], 5, 6, 4, 5, 10),
        landed_row(7, 2, "BBB", D[1], 5, 6, 4, 5, NAN),
        landed_row(8, 2, "CCC", D[2], 1, 1, 1, 1, 0),
    ],
    [
        landed_row(9, 3, "BBB", D[1], 5, 6, 4, 5.5, 12),
        landed_row(10, 3, "AAA", D[2], 11, 11, 11, 11, 0),
        landed_row(11, 3, "CCC", D[2], 2, 2, 2, 2, 1),
        landed_row(12, 3, "DDD", D[3], -1, 1, -2, 0.5, 1),
    ],
]


def write_landed_files(spark, folder, files=None):
    for i, rows in enumerate(files or FILES):
        spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
        for name in os.listdir(os.path.join(folder, f"part{i}")):
            if name.endswith(".parquet"):
                os.replace(os.path.join(folder, f"part{i}", name), os.path.join(folder, f"landed_{i}.parquet"))


def test_stream_equals_batch_cleaning(spark):
    source = tempfile.mkdtemp(prefix="barlab-stream-src-")
    write_landed_files(spark, source)
    landed = spark.read.schema(LANDED_SCHEMA).parquet(os.path.join(source, "landed_*.parquet"))
    cleaned, quarantine = landing.streamed_bar_landing(
        spark, source, run_folder(spark, "test-landing"), pattern="landed_*.parquet", files_per_batch=1
    )
    assert_same_rows(cleaned.toPandas(), cleaning.clean_bars(landed).toPandas(), rel=0.0)

    batch_reasons = cleaning.quarantine_bad_bars(landed).groupBy("reason").count()
    stream_reasons = quarantine.groupBy("reason").count()
    assert_same_rows(stream_reasons.toPandas(), batch_reasons.toPandas(), rel=0.0)
    assert {r["reason"]: r["count"] for r in stream_reasons.collect()} == {
        "repeated_key": 4,
        "incomplete": 2,
        "invalid": 2,
    }
    assert {tuple(r) for r in cleaned.select("ticker", "date").collect()} == {
        ("AAA", D[0]),
        ("AAA", D[1]),
        ("AAA", D[2]),
        ("BBB", D[1]),
        ("CCC", D[2]),
    }


def test_expand_copies_across_part_boundaries(spark):
    counts = [1, cleaning.EXPAND_PART_ROWS, cleaning.EXPAND_PART_ROWS + 1, 200_000]
    df = spark.createDataFrame([(f"r{i}", c) for i, c in enumerate(counts)], "name STRING, copies LONG")
    out = cleaning.expand_copies(df).groupBy("name").count()
    assert {r["name"]: r["count"] for r in out.collect()} == {f"r{i}": c for i, c in enumerate(counts)}


def test_quarantine_of_a_row_landed_many_times(spark):
    copies = 200_000
    hot = spark.range(copies).select(
        F.lit(1).cast("long").alias("seq"),
        F.lit(1).cast("long").alias("batch_id"),
        F.lit(dt.datetime(2024, 4, 1)).alias("landed_at"),
        F.lit("AAA").alias("ticker"),
        F.lit(D[0]).alias("date"),
        *[F.lit(v).alias(c) for v, c in [(10.0, "open"), (11.0, "high"), (9.0, "low"), (10.0, "close"), (5.0, "volume")]],
    )
    landed = hot.unionByName(spark.createDataFrame(FILES[2], LANDED_SCHEMA))
    reasons = cleaning.quarantine_bad_bars(landed).groupBy("reason").count()
    assert {r["reason"]: r["count"] for r in reasons.collect()} == {"repeated_key": copies - 1, "invalid": 1}
    assert cleaning.clean_bars(landed).count() == 4


# One made-up file where a key repeats many times within one micro-batch: a
# later correction written first, the first arrival, its copies, an
# incomplete row, and an invalid first arrival of a second key.
HOT_KEY_FILE = [
    landed_row(9, 1, "HOT", D[0], 10, 12, 9, 11, 100),
    *[landed_row(3, 1, "HOT", D[0], 10, 11, 9, 10, 100) for _ in range(5)],
    landed_row(2, 1, "HOT", D[0], 10, 11, 9, None, 100),
    landed_row(7, 1, "HOT", D[0], 10, 13, 9, 12, 100),
    landed_row(4, 1, "BAD", D[0], 5, 4, 6, 5, 10),
    landed_row(8, 1, "BAD", D[0], 5, 6, 4, 5, 10),
]


def test_stream_decides_a_key_that_repeats_within_one_batch(spark):
    source = tempfile.mkdtemp(prefix="barlab-stream-hot-")
    write_landed_files(spark, source, [HOT_KEY_FILE])
    landed = spark.read.schema(LANDED_SCHEMA).parquet(os.path.join(source, "landed_*.parquet"))
    cleaned, quarantine = landing.streamed_bar_landing(
        spark, source, run_folder(spark, "test-landing-hot"), pattern="landed_*.parquet"
    )
    cleaned_rows, quarantined = cleaned.toPandas(), quarantine.toPandas()
    assert_same_rows(cleaned_rows, cleaning.clean_bars(landed).toPandas(), rel=0.0)
    assert cleaned_rows["close"].tolist() == [10.0]
    expected = cleaning.quarantine_bad_bars(landed).toPandas()
    assert_same_rows(quarantined[expected.columns.tolist()], expected, rel=0.0)
    assert sorted(quarantined["reason"]) == ["incomplete"] + ["invalid"] + ["repeated_key"] * 7


def test_stream_goes_on_after_a_stop_inside_a_batch(spark, monkeypatch):
    """The second delivery stops after its kept bars are written; the next run redoes it."""
    source, folder = run_folder(spark, "test-deliveries"), run_folder(spark, "test-restart")

    def deliver(rows):
        spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(source)

    deliver(FILES[0])
    landing.streamed_bar_landing(spark, source, folder)
    deliver(FILES[1])
    with monkeypatch.context() as patch:
        patch.setattr(loads, "expand_copies", lambda rows: rows.select(F.raise_error(F.lit("stopped")).alias("seq")))
        with pytest.raises(Exception, match="stopped"):
            landing.streamed_bar_landing(spark, source, folder)
    deliver(FILES[2])
    cleaned, quarantine = landing.streamed_bar_landing(spark, source, folder)
    landed = spark.read.schema(LANDED_SCHEMA).parquet(source)
    assert_same_rows(cleaned.toPandas(), cleaning.clean_bars(landed).toPandas(), rel=0.0)
    assert_same_rows(quarantine.toPandas(), cleaning.quarantine_bad_bars(landed).toPandas(), rel=0.0)


def test_landed_feed_is_split_into_two_tables(spark):
    landed = spark.createDataFrame([row for rows in FILES for row in rows], LANDED_SCHEMA)
    cleaned, quarantine = loads.land_feed(landed, run_folder(spark, "test-split"))
    assert cleaned.count() + quarantine.count() == landed.count()
    assert_same_rows(cleaned.toPandas(), cleaning.clean_bars(landed).toPandas(), rel=0.0)


def test_first_row_of_a_new_key_wins_and_staging_is_removed(spark):
    table = new_table(spark)
    rows = [(*feature_row("AAA", D[0], close), seq) for seq, close in [(7, 12.0), (3, 11.0), (5, 10.0)]]
    schema = StructType([*FEATURE_SCHEMA.fields, StructField("seq", LongType())])
    table.insert_if_absent(spark.createDataFrame(rows, schema), order="seq")
    assert stored_closes(table) == {("AAA", D[0]): 11.0}
    left = os.listdir(os.path.dirname(run_folder(spark, "any")).removeprefix("file:"))
    assert not [name for name in left if name.startswith(f"{table.name}-staging")]


def test_created_table_states_its_constraints(spark):
    rows = new_table(spark).schema_rows().collect()
    assert [r.column_name for r in rows if r.in_key] == ["ticker", "date"]
    assert len(rows) == 15 and not any(r.nullable for r in rows)
    # A table made elsewhere without these rules does not claim them.
    other = PriceTable(spark, f"prices_{uuid.uuid4().hex[:10]}", run_folder(spark, "test-table"))
    spark.catalog.createTable(other.name, other.location, "parquet", FEATURE_SCHEMA)
    assert all(r.nullable and not r.in_key for r in other.schema_rows().collect())


def test_replacing_tickers_is_all_or_nothing(spark):
    table = new_table(spark)
    old = [feature_row("AAA", D[0], 1.0), feature_row("AAA", D[1], 2.0), feature_row("BBB", D[0], 3.0)]
    table.insert_if_absent(spark.createDataFrame(old, FEATURE_SCHEMA))
    tickers = spark.createDataFrame([("AAA",)], "ticker STRING")
    bad = [feature_row("AAA", D[1], 9.0), feature_row("AAA", D[2], 1e8)]
    with pytest.raises(LoadRejected):
        table.replace_tickers(tickers, spark.createDataFrame(bad, FEATURE_SCHEMA))
    assert table.read().count() == 3
    table.replace_tickers(tickers, spark.createDataFrame(bad[:1], FEATURE_SCHEMA))
    assert stored_closes(table) == {("AAA", D[1]): 9.0, ("BBB", D[0]): 3.0}


def test_wide_snapshot_of_many_tickers_is_written_and_read_back(spark):
    long = spark.range(1200).select(
        F.format_string("T%04d.B", "id").alias("ticker"), F.lit(D[0]).cast("timestamp_ntz").alias("date"),
        F.col("id").cast("double").alias("close"),
    )
    wide = snapshot.write_snapshot(long, run_folder(spark, "test-wide"))
    row = wide.first().asDict()
    assert len(row) == 1201 and row["close_t1199_b"] == 1199.0


def test_download_headings_become_standard_names(spark):
    df = spark.createDataFrame([("AAA", 1.0, 2)], "level_1 STRING, Open DOUBLE, other INT")
    once = snapshot.normalize_columns(df)
    assert once.columns == ["ticker", "open", "other"] == snapshot.normalize_columns(once).columns
