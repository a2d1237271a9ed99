"""Parquet sources: the flat sales tables and the declared column specs.

Tables are read lazily; column pruning and filter pushdown reach the Parquet
scan, so a job that needs three of the 51 flat columns reads only those three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawhouse.schemas import FLAT_COLUMNS, FLAT_SCHEMA, spark_type_for_declared


class SchemaMismatchError(ValueError):
    """A table lacks a declared column or holds it under another type."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def declared_columns(specs: DataFrame, table_name: str = "flat_sales") -> list[dict]:
    """Declared columns of one table in ordinal order.

    The spec table is fixed metadata (one row per declared column), so the rows
    of one table are brought to the driver to drive schema checks and parsing.
    """
    rows = (
        specs.filter(F.col("table_name") == table_name)
        .select("ordinal", "column_name", "data_type", "max_length", "numeric_precision", "numeric_scale")
        .orderBy("ordinal")
        .collect()
    )
    return [r.asDict() for r in rows]


def check_declared_schema(df: DataFrame, columns: list[dict], extra: dict[str, T.DataType] | None = None) -> None:
    """Fail unless every declared column is present (by name) with the type its declaration maps to."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    expected = {c["column_name"]: spark_type_for_declared(c["data_type"]) for c in columns}
    expected.update(extra or {})
    problems = []
    for name, dtype in expected.items():
        if name not in actual:
            problems.append(f"missing column {name}")
        elif actual[name] != dtype:
            problems.append(f"column {name} is {actual[name].simpleString()}, declared {dtype.simpleString()}")
    if problems:
        raise SchemaMismatchError("; ".join(problems))


def ingest_flat(flat: DataFrame, specs: DataFrame) -> DataFrame:
    """The flat table under its declared schema: checked, then its 51 columns in declared order."""
    check_declared_schema(flat, declared_columns(specs), {"source_file": T.StringType()})
    return flat.select(*FLAT_COLUMNS)


def read_flat(spark: SparkSession, folder: str, name: str = "flat_sales", specs_name: str = "column_specs") -> DataFrame:
    """Read a flat sales table and check it against the declared column specs."""
    return ingest_flat(read_table(spark, folder, name), read_table(spark, folder, specs_name))


def read_flat_csv(spark: SparkSession, paths: str | list[str], date_format: str = "M/d/yyyy") -> DataFrame:
    """Read export CSV files with Spark's CSV reader under the declared flat schema.

    Fields bind by position after the header; an unquoted empty field is NULL
    and a quoted empty field the empty string; any malformed record fails the
    read (all-or-nothing). ``source_file`` is the file's name. For per-file
    acceptance with a quarantine, parse the lines with ``csv_lines`` instead.
    """
    declared = T.StructType([f for f in FLAT_SCHEMA.fields if f.name != "source_file"])
    df = (
        spark.read.schema(declared)
        .option("header", True).option("quote", '"').option("escape", '"')
        .option("emptyValue", "").option("nullValue", "\u0000")
        .option("dateFormat", date_format).option("mode", "FAILFAST")
        .csv(paths)
    )
    name = F.regexp_extract(F.url_decode(F.col("_metadata.file_name")), r"([^/]*)$", 1)
    return df.select(*[F.col(f.name) for f in declared.fields], name.alias("source_file"))
