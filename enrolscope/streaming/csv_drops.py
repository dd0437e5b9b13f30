"""Plain CSV drops loaded as they arrive.

The stream is one of file names: its checkpoint records which files each batch took, and
the batch then reads these files, each by its own header.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolscope.operators.rollup import with_bands
from enrolscope.sources.csv_files import CSV_FILES, read_csv_by_header
from enrolscope.sources.extracts import FACTS, TEXT_FIELDS, extract_schema
from enrolscope.streaming.extracts import ALL_FILES, StreamLayout, run_to_end, write_batch

_FILE = "path string, modificationTime timestamp, length long, content binary"
DROP_COLUMNS = ("fact", "source_file", "received_at", *TEXT_FIELDS, "band_0_5", "band_5_17", "band_adult")


def ingest_csv_drops(spark: SparkSession, layout: StreamLayout, facts: tuple[str, ...] = tuple(FACTS),
                     max_files_per_trigger: int = 1000) -> DataFrame:
    """Load the CSV files that arrived in each fact's landing folder since the last call.

    Returns all lines loaded so far, repeats included: ``fact``, the file's name and time,
    the text as it stands in the file, and the measures by age band, null where the file
    lacks the column.  Every line is loaded exactly once, whatever the stops and restarts,
    also from a file that arrives with an old time.  A landing folder without a CSV file
    is an error.
    """
    for fact in facts:
        folder = layout.fact_landing(fact)
        _require_files(spark, folder)

        def load(batch: DataFrame, batch_id: int, fact: str = fact) -> None:
            files = [row.path for row in batch.collect()]
            if files:
                lines = read_csv_by_header(batch.sparkSession, files, extract_schema(FACTS[fact]))
                write_batch(with_bands(lines, fact).drop("fact"), layout.table(f"csv_lines/fact={fact}"), batch_id)

        names = spark.readStream.format("binaryFile").schema(_FILE).options(
            **CSV_FILES, **ALL_FILES, maxFilesPerTrigger=max_files_per_trigger).load(folder).select("path")
        run_to_end(names.writeStream.foreachBatch(load).option("checkpointLocation", layout.checkpoint(f"csv_{fact}"))
                   .trigger(availableNow=True).start())
    return read_csv_lines(spark, layout, facts)


def _require_files(spark: SparkSession, folder: str) -> None:
    try:
        found = not spark.read.format("binaryFile").options(**CSV_FILES).load(folder).select("path").isEmpty()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        found = False
    if not found:
        raise FileNotFoundError(f"no CSV files under {folder}")


def read_csv_lines(spark: SparkSession, layout: StreamLayout, facts: tuple[str, ...] = tuple(FACTS)) -> DataFrame:
    """The lines of all CSV drops loaded so far."""
    parts = [spark.read.parquet(layout.table(f"csv_lines/fact={fact}")).withColumn("fact", F.lit(fact)) for fact in facts]
    return reduce(DataFrame.unionByName, parts).select(*DROP_COLUMNS)
