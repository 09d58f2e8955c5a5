"""Streaming sources that read the raw tables from Parquet files in a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayline.schema import CHARTING_INPUT, LAB_INPUT, LOADED_AT, PATIENT_INPUT, to_ddl
from stayline.sources import filesystem
from stayline.sources.tables import CHARTING, LAB, PATIENT, RawTable, Records

# The columns that the live tables read from each feed.
FEED_COLUMNS = {
    PATIENT.name: {**PATIENT_INPUT, LOADED_AT: "timestamp_ntz"},
    LAB.name: {
        "labid": "bigint",
        **LAB_INPUT,
        "labresultrevisedoffset": "bigint",
        LOADED_AT: "timestamp_ntz",
    },
    CHARTING.name: {
        "nursingchartid": "bigint",
        **CHARTING_INPUT,
        LOADED_AT: "timestamp_ntz",
    },
}


def open_feeds(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> Records:
    """Return streaming `Records` for the files under `<landing_dir>/patient`, `/lab` and `/nursecharting`."""

    def open_table(table: RawTable) -> DataFrame:
        reader = spark.readStream.schema(to_ddl(FEED_COLUMNS[table.name]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(f"{landing_dir}/{table.name}", recursiveFileLookup=True)

    return Records(open_table)


class StagedLoad:
    """Rows written to a staging directory and published to a feed atomically by `release`.

    Loads are idempotent by name: one that already exists in the feed is not written or published again.
    """

    def __init__(
        self, rows: DataFrame, landing_dir: str, table_name: str, name: str
    ) -> None:
        spark = rows.sparkSession
        feed_dir = f"{landing_dir}/{table_name}"
        self._path = f"{feed_dir}/{name}"
        self._hidden = None
        if not filesystem.exists(spark, self._path):
            # Spark's readers skip directories whose names start with an underscore.
            self._hidden = filesystem.TemporaryFolder(spark, feed_dir, "_waiting")
            rows.write.parquet(self._hidden.path, mode="append")

    def release(self) -> None:
        """Publish the staged rows to the feed."""
        if self._hidden:
            self._hidden.keep_as(self._path)
