"""Reading tables with their declared schema.

A load never infers types: the file footer is compared with the declared
schema first (a metadata-only step), so a missing column or a changed type
fails the load instead of turning silently into nulls.  The data itself is
then read with the declared schema, which lets Catalyst push filters and
column pruning into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payledger import schemas
from payledger.functions.columns import decode_flag


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(stored: T.StructType, declared: T.StructType, table: str) -> None:
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif field.dataType != found[field.name]:
            problems.append(f"{field.name} is {found[field.name].simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table at ``path`` with the declared schema of ``table``."""
    declared = schema if schema is not None else schemas.TABLES[table]
    # Merging compares the footers of all files in a job of its own.
    try:
        stored = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Py4JJavaError as problem:
        if "CANNOT_MERGE" not in str(problem):
            raise
        raise SchemaMismatch(f"{table}: its files store a column with different types") from problem
    check_schema(stored, declared, table)
    return spark.read.schema(declared).parquet(path)


@dataclass(frozen=True)
class AppendTarget:
    """A shared folder in which jobs append rows to the stored tables.

    Each run owns one sub-folder per table and replaces it as a whole, so a run
    that is repeated adds nothing twice.  Later runs read the rows of all
    others beside the stored tables, which stay as they are.
    """

    folder: str
    run: str

    def write(self, rows: DataFrame, table: str) -> None:
        """Append ``rows`` in the stored layout: flags as 1 and 0."""
        flags = {c: F.when(F.col(c), 1).when(~F.col(c), 0).cast("smallint") for c, kind in rows.dtypes if c in FLAG_COLUMNS.get(table, []) and kind == "boolean"}
        stored = rows.withColumns(flags) if flags else rows
        stored.select([F.col(f.name).cast(f.dataType) for f in schemas.TABLES[table].fields]).write.mode("overwrite").parquet(f"{self.folder}/{table}/run={self.run}")

    def read(self, spark: SparkSession, table: str) -> DataFrame | None:
        """What other runs appended to ``table``; None before the first."""
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{table}")
        if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return None
        declared = schemas.TABLES[table]
        rows = spark.read.schema(T.StructType([*declared.fields, T.StructField("run", T.StringType())])).parquet(f"{self.folder}/{table}")
        return rows.where(F.col("run") != self.run).select(declared.names)


class TableSource:
    """A folder holding one ``<name>.parquet`` per table, with the rows that
    earlier runs appended to them, if a target for those is given."""

    def __init__(self, spark: SparkSession, root: str, appended: AppendTarget | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.appended = appended

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        stored = read_table(self.spark, self.path(table), table)
        added = self.appended.read(self.spark, table) if self.appended else None
        return stored if added is None else stored.unionByName(added)

    def is_folder(self, table: str) -> bool:
        """Whether the table is a folder of files (else a single file)."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.getFileStatus(path).isDirectory()

    def stream(self, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table as a streaming source with its declared schema.

        New files landing in a table folder become new micro-batches.  A
        table stored as one file is read from its parent folder through a
        file-name filter, since a streaming source needs a folder.
        """
        try:
            self.read(table)  # refuses files that don't match the declared schema
        except AnalysisException as problem:
            if "UNABLE_TO_INFER_SCHEMA" not in str(problem):
                raise  # else the folder is still empty, which a feed may be
        reader = self.spark.readStream.schema(schemas.TABLES[table])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if self.is_folder(table):
            return reader.parquet(self.path(table))
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(self.root)

    def __getattr__(self, table: str) -> DataFrame:
        if table in schemas.TABLES:
            return self.read(table)
        raise AttributeError(table)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict, partitions: int,
                    lower: int, upper: int, source_table: str | None = None,
                    column_prefixes: tuple[str, ...] = ()) -> DataFrame:
    """Read a stored table from a relational database in parallel.

    The read is split into ``partitions`` ranges of ``record_id`` between
    ``lower`` and ``upper`` (rows outside the bounds still land in the first
    and last ranges), so every executor pulls its own slice.  Stored column
    names are matched case-insensitively to the declared ones after dropping
    any of ``column_prefixes``, and cast to the declared types; smallint flags
    stay smallints.
    """
    declared = schemas.TABLES[table]
    raw = spark.read.jdbc(
        url, source_table or table, column="record_id", lowerBound=lower, upperBound=upper,
        numPartitions=partitions, properties=properties,
    )
    found = {}
    for c in raw.columns:
        name = c.lower()
        for prefix in column_prefixes:
            if name.startswith(prefix):
                name = name[len(prefix):]
        found[name] = c
    missing = [f.name for f in declared.fields if f.name not in found]
    if missing:
        raise SchemaMismatch(f"{table}: missing column(s) {', '.join(missing)}")
    return raw.select([F.col(found[f.name]).cast(f.dataType).alias(f.name) for f in declared.fields])


FLAG_COLUMNS = {
    "notifications": ["success"],
    "payment_methods": ["is_recurring", "is_default", "is_deleted"],
}


def scan_with_flags(df: DataFrame, table: str) -> DataFrame:
    """Decode the stored smallint flags of ``table`` to booleans, in place."""
    flags = FLAG_COLUMNS.get(table, [])
    return df.select([decode_flag(c).alias(c) if c in flags else c for c in df.columns])


def _duck_flag(c: str) -> str:
    return f"CASE WHEN {c} IN (1, 49) THEN TRUE WHEN {c} IN (0, 48) THEN FALSE END AS {c}"


# DuckDB statements over the stored tables that state what each scan returns.
SCAN_RESPONSES_SQL = "SELECT * FROM responses"
SCAN_NOTIFICATIONS_SQL = f"SELECT * REPLACE ({_duck_flag('success')}) FROM notifications"
SCAN_PAYMENT_METHODS_SQL = (
    f"SELECT * REPLACE ({_duck_flag('is_recurring')}, {_duck_flag('is_default')}, {_duck_flag('is_deleted')}) "
    "FROM payment_methods"
)
