"""Reading the shop's tables under their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.schema import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one table with its declared schema; nothing is inferred."""
    path = os.path.join(folder, f"{name}.{fmt}") if fmt == "parquet" else os.path.join(folder, name)
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(path)


class Tables:
    """Lazy access to the shop's tables stored in one folder.

    Each table is scanned on first use and the same DataFrame is handed out
    afterwards, so a plan that reads a table twice lets Spark reuse the exchange.
    Tables can be replaced (for example by cleaned or generated versions) with
    ``with_table``.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._replaced = set(self._frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"table {name!r} was not supplied")
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def as_stored(self, name: str) -> DataFrame:
        """The table with the types its files have, for checks of whether they fit the declared ones."""
        return self[name] if self.folder is None or name in self._replaced else self.spark.read.parquet(
            table_path(self.folder, name))

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        frames = dict(self._frames)
        frames[name] = df
        return Tables(self.spark, self.folder, frames)


def _raw_csv(spark: SparkSession, path: str, names: list[str], null_value: str | None = None,
             multiline: bool = False) -> DataFrame:
    raw_schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    reader = (
        spark.read.option("header", True).option("mode", "FAILFAST").option("encoding", "UTF-8")
        .option("multiLine", multiline)
    )
    if null_value is not None:
        # With an explicit NULL marker, a quoted empty field stays an empty string.
        reader = reader.option("nullValue", null_value)
    return reader.schema(raw_schema).csv(path)


def _typed(raw: DataFrame, table: str, names: list[str]) -> DataFrame:
    out = []
    for field in SCHEMAS[table].fields:
        if field.name in names:
            c = F.col(field.name)
            if not isinstance(field.dataType, T.StringType):
                c = F.trim(c)
            out.append(c.cast(field.dataType).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*out)


def load_csv(spark: SparkSession, path: str, table: str, columns: list[str] | None = None,
             null_value: str | None = None, multiline: bool = False) -> DataFrame:
    """Load a headed CSV file into a table's typed columns by position.

    The file is read as text (so a padded integer such as ``'65 '`` is not silently
    turned into NULL) and each column is then cast to its declared type; text keeps
    its padding.  ``columns`` names the file's columns in file order when they differ
    from the table's order or cover only some of them; absent columns are NULL.
    Malformed lines fail the load instead of being dropped.  ``null_value`` names the
    text that stands for NULL (then ``""`` is an empty string); ``multiline`` allows
    quoted values with line breaks, at the cost of reading each file in one task.
    """
    names = columns or [f.name for f in SCHEMAS[table].fields]
    return _typed(_raw_csv(spark, path, names, null_value, multiline), table, names)


def load_csv_numbered(spark: SparkSession, path: str, table: str, columns: list[str],
                      id_col: str = "id") -> DataFrame:
    """Load a headed CSV file that has no id column; ids 1, 2, ... follow line order.

    Line order is (file path, split offset, position in the split); the numbering is
    gap-free and distributed (see ``assign_consecutive_ids``).
    """
    from stockroom.operators.writes import assign_consecutive_ids

    raw = _raw_csv(spark, path, columns).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"),
    )
    numbered = assign_consecutive_ids(raw, ["_file", "_block", "_line"], id_col="_seq")
    typed = _typed(numbered.withColumn(id_col, F.col("_seq").cast("string")), table, [*columns, id_col])
    return typed
