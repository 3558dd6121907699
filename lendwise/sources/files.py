"""Parquet and CSV input and output."""

from __future__ import annotations

import csv
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from lendwise.functions.text import nan_to_null
from lendwise.operators.relational import normalize_name
from lendwise.schema import RAW_SCHEMA
from lendwise.workspace import locate


def table_path(directory: str, name: str) -> str:
    return f"{directory.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """A Parquet table ``<directory>/<name>.parquet``."""
    return spark.read.parquet(table_path(directory, name))


def nulls_for_nan(df: DataFrame) -> DataFrame:
    """Turn float NaN into NULL in every double column (NaN is 'missing' in the loan data)."""
    return df.select(*[
        nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType))
        else F.col(f.name)
        for f in df.schema.fields
    ])


def read_loans(spark: SparkSession, directory: str, name: str = "loan_extract") -> DataFrame:
    """The raw loan extract with NaN read as NULL."""
    return nulls_for_nan(read_table(spark, directory, name))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  files: int | None = None) -> None:
    """Replace the Parquet table at ``path``; ``files`` compacts the output to that many files."""
    if files:
        df = df.coalesce(files)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


#: A CSV file with line breaks inside values is read by one task, so no file may grow with the table.
CSV_FILE_ROWS = 100_000


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with headed CSV that reads back value for value.

    Quotes are doubled (RFC 4180), leading and trailing blanks are kept, and
    text holding separators, quotes or line breaks is quoted. Files hold at most
    ``CSV_FILE_ROWS`` rows, so that tasks share the reading.
    """
    (df.write.mode("overwrite")
     .option("maxRecordsPerFile", CSV_FILE_ROWS)
     .option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Read headed CSV written by ``write_csv`` with declared column types.

    Malformed records raise instead of being dropped or nulled. Writers leave a
    NULL empty and quote an empty string, so no text may stand for NULL; the
    mark that the reader asks for is drawn at random each time.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", True)
            .option("nullValue", uuid.uuid4().hex)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV with inferred types, for one-off conversions of unknown extracts."""
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("inferSchema", True).csv(path))


def _list_files(spark: SparkSession, path: str) -> list:
    """The data files at ``path``, a file or a folder with any folders in it."""
    store, root = locate(spark, path)
    found, files = store.listFiles(root, True), []
    while found.hasNext():
        file = found.next().getPath()
        inner = file.toString()[len(store.makeQualified(root).toString()):]
        if not any(part.startswith(("_", ".")) for part in inner.split("/")):
            files.append(file)
    return files


def _read_heading(spark: SparkSession, file) -> tuple[str, ...]:
    """The column names in a CSV file's first line, lower-cased with blanks as ``_``."""
    java = spark.sparkContext._jvm.java.io
    lines = java.BufferedReader(java.InputStreamReader(file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file), "UTF-8"))
    try:
        first = lines.readLine()
    finally:
        lines.close()
    return tuple(normalize_name(name) for name in next(csv.reader([(first or "").removeprefix("\ufeff")]), []))


def read_export(spark: SparkSession, path: str, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Read headed CSV files, each by its own heading, as the columns of ``schema``.

    Files may differ in the order of columns and in how names are written (``Loan Id`` or ``loan_id``). Only the
    heading of each file is read beforehand. Columns that ``schema`` lacks are left out; one that a file lacks,
    or has twice, is an error. Empty files give no rows.
    """
    with ThreadPoolExecutor(16) as pool:
        files = _list_files(spark, path)
        headings = list(pool.map(lambda file: _read_heading(spark, file), files))
    alike: dict[tuple[str, ...], list[str]] = {}
    for file, heading in zip(files, headings):
        if heading:
            alike.setdefault(heading, []).append(file.toString())
    tables = [spark.createDataFrame([], schema)]
    for heading, paths in alike.items():
        wrong = [name for name in schema.fieldNames() if heading.count(name) != 1]
        if wrong:
            raise ValueError(f"columns missing or repeated in {paths[0]}: {wrong}")
        known = {field.name: field.dataType for field in schema}
        columns = T.StructType([T.StructField(name if name in known else f"{name}#{i}", known.get(name, T.StringType()))
                                for i, name in enumerate(heading)])
        tables.append(read_csv(spark, paths, columns).select(*schema.fieldNames()))
    return reduce(DataFrame.unionByName, tables)


def csv_to_parquet(spark: SparkSession, csv_path: str, parquet_path: str,
                   schema: T.StructType | None = RAW_SCHEMA) -> DataFrame:
    """Convert a headed CSV extract to Parquet once; later jobs read the Parquet copy.

    With ``schema`` the columns are found by their headings and get its types; without it, types are inferred
    from the data. Converting again replaces the table.
    """
    df = read_export(spark, csv_path, schema) if schema is not None else read_csv_inferred(spark, csv_path)
    write_parquet(df, parquet_path)
    return spark.read.parquet(parquet_path)
