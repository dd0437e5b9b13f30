"""CSV drops whose files may order, add or omit columns differently.

Spark's CSV reader binds columns by position, so a folder of files with different
headers would silently swap columns.  This reader takes each file's header line first,
groups the files by header, and reads each group with its own columns.
"""

from __future__ import annotations

import csv
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Columns that a file says about itself when its header lacks them.
FILE_COLUMNS = {"source_file": "_metadata.file_name", "received_at": "_metadata.file_modification_time"}

#: In a folder, only files with this ending are data.
CSV_FILES = {"pathGlobFilter": "*.csv"}

#: Values as they stand between the commas: white space stays, quotes inside are doubled.
CSV_FORMAT = {"encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


#: Files whose headers are read at the same time; each takes a few short calls to the store.
HEADERS_AT_ONCE = 16


def _header(spark: SparkSession, file: str) -> str | None:
    """The first line of a file that is not blank, with its carriage return if it has one."""
    java = spark._jvm.java
    path = spark._jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path)
    try:
        lines = java.util.Scanner(stream, "UTF-8").useDelimiter("\n")
        while lines.hasNext():
            line = lines.next()
            if line.strip("\ufeff\r"):
                return line
        if lines.ioException() is not None:
            raise OSError(f"could not read {file}: {lines.ioException().toString()}")
        return None
    finally:
        stream.close()


def files_by_header(spark: SparkSession, path: str | list[str]) -> dict[tuple[tuple[str, ...], bool], list[str]]:
    """The CSV files under ``path`` by the column names of their header, and whether lines end in a plain line feed.

    Only the start of each file is read.
    """
    files = path
    if isinstance(path, str):
        found = spark.read.format("binaryFile").options(**CSV_FILES).load(path).select("path", "length")
        files = [row.path for row in found.where("length > 0").collect()]
    files = sorted(files)
    with ThreadPool(HEADERS_AT_ONCE) as pool:
        headers = pool.map(lambda file: _header(spark, file), files)
    groups: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for file, header in zip(files, headers):
        if header is None:
            continue
        if header.count('"') % 2:
            raise ValueError(f"the header of {file} has a line break within quotes")
        names = next(csv.reader([header.strip("\ufeff\r")]))
        groups.setdefault((tuple(names), not header.endswith("\r")), []).append(file)
    return groups


def read_csv_by_header(spark: SparkSession, path: str | list[str], schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """Lines of all CSV files under ``path``, bound to ``schema`` by header names.

    ``path`` is a folder, of which only files ending in ``.csv`` are read, or a list of
    files.  The first line of each file is its header, with any number of columns.  A field
    absent from it is null for that file's lines, but ``source_file`` and ``received_at``
    then come from the file's name and time.  Header names not in ``schema`` are ignored.
    Text stays as it is, with its white space, quotes and line breaks, but empty text is
    null.  In files whose lines end in a carriage return and a line feed, such a pair within
    quotes becomes a line feed.  Numbers are converted as ``conform_by_name`` does.  A path
    without any CSV line is an error.

    Each file is read by one task, as quoted text may hold line breaks.  Where none does,
    ``line_breaks=False`` lets Spark split large files.
    """
    from enrolscope.sources.extracts import conform_by_name

    groups = files_by_header(spark, path)
    if not groups:
        raise FileNotFoundError(f"no CSV files with a header line under {path}")
    parts = []
    for (names, plain), files in groups.items():
        cells = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(names))])
        reader = spark.read.schema(cells).options(**CSV_FORMAT, header="true", multiLine=str(line_breaks).lower())
        # Told the line's end, Spark leaves other line breaks within quotes as they are.
        lines = (reader.option("lineSep", "\n") if plain else reader).csv(files)
        known = {name: F.nullif(F.col(f"_c{i}"), F.lit("")) for i, name in reversed(list(enumerate(names)))}
        own = {name: F.col(source) for name, source in FILE_COLUMNS.items()}
        bound = {**own, **known}
        parts.append(conform_by_name(
            lines.select(*[bound[f.name].alias(f.name) for f in schema.fields if f.name in bound]), schema))
    return reduce(DataFrame.unionByName, parts)
