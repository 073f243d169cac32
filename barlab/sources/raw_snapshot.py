"""The stored raw snapshot: the bars of the latest fetch, uncleaned."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from barlab.sources.price_table import point_table_to


def replace_snapshot(bars: DataFrame, name: str, folder: str) -> DataFrame:
    """Makes ``bars`` the whole content of the table ``name``; returns it as read back.

    Each snapshot gets a new folder under ``folder`` and the catalog is pointed to it
    when it is complete, so a failed fetch leaves the previous snapshot in place.
    Earlier folders are left to their owner.
    """
    spark = bars.sparkSession
    version = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    bars.write.parquet(version)
    if spark.catalog.tableExists(name):
        point_table_to(spark, name, version)
    else:
        spark.catalog.createTable(name, version, "parquet", bars.schema)
    return spark.table(name)
