"""Parse raw CSV export lines into typed flat rows, whole files or nothing.

Export files arrive as text lines (file_name, line_number, line). Line 1 of
each file is the header. Every other line is one record: comma-separated
fields, ``"`` quoting with ``""`` inside quotes, bound by position to the
declared flat columns. An unquoted empty field is NULL, a quoted empty field
is the empty string. Dates are ``M/d/yyyy``; decimals are rounded half-up to
their declared scale and must then fit the declared precision.

Parsing is done with built-in expressions (a field regex, ``try_cast``,
``try_to_date``), so it runs inside the JVM in whole-stage code, one record
per row, with no Python worker. A file is rejected whole when any of its
records is bad: per-file bad counts are aggregated (partial aggregation
before the shuffle) and joined back, so a huge file is never gathered into
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawhouse.schemas import spark_type_for_declared

# One CSV field after its comma: a quoted field ("" escapes a quote), or else everything up to the next comma.
# Possessive loops over character classes keep the matcher iterative on very long fields.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
DATE_FORMAT = "M/d/yyyy"


def split_fields(line: Column) -> Column:
    """The fields of a line as written (quotes kept), in order; a comma put in front gives every field one."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def _is_quoted(raw: Column) -> Column:
    """Whether a field is quoted as a whole; quotes elsewhere, as in 5" tape, belong to its text."""
    inner = F.replace(raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit(""))
    return raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2) & ~inner.contains('"')


def field_value(raw: Column) -> Column:
    """The text of one raw field: quotes removed and unescaped; NULL for an unquoted empty field."""
    unquoted = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"')
    return F.when(_is_quoted(raw), unquoted).when(raw == "", F.lit(None)).otherwise(raw)


def convert(value: Column, data_type: str) -> Column:
    """The typed value of a field text under a declared type; NULL when it does not convert."""
    t = data_type.strip().lower()
    if t.startswith("varchar") or t == "text":
        return value
    text = F.when(value != "", value)
    if t == "date":
        return F.try_to_date(text, DATE_FORMAT)
    return text.try_cast(spark_type_for_declared(t).simpleString())


def _is_text(data_type: str) -> bool:
    t = data_type.strip().lower()
    return t.startswith("varchar") or t == "text"


def parsed_records(lines: DataFrame, columns: list[dict]) -> DataFrame:
    """One row per record (header skipped): file_name, line_number, n_fields, bad, _texts and typed columns.

    ``_texts`` holds the unquoted field texts; every declared column ``c`` is
    its typed value (NULL when the record has the wrong number of fields).
    The steps are separate projections so that each generated method stays
    small: the per-field rules are one lambda over the field array, not one
    copy per column.
    """
    n = len(columns)
    split = lines.filter(F.col("line_number") > 1).select(
        "file_name", "line_number", split_fields(F.col("line")).alias("_raw")
    )
    fields = split.select(
        "file_name", "line_number", F.size("_raw").alias("n_fields"),
        F.transform("_raw", field_value).alias("_texts"),
    )
    typed = fields.select(
        "file_name", "line_number", "n_fields", "_texts",
        *[F.when(F.col("n_fields") == n, convert(F.get("_texts", i), c["data_type"])).alias(c["column_name"])
          for i, c in enumerate(columns)],
    )
    failures = F.lit(False)
    for i, c in enumerate(columns):
        if not _is_text(c["data_type"]):
            text = F.get("_texts", i)
            failures = failures | (text.isNotNull() & (text != "") & F.col(c["column_name"]).isNull())
    bad = (F.col("n_fields") != n) | F.coalesce(failures, F.lit(False))
    return typed.select("file_name", "line_number", "n_fields", bad.alias("bad"), "_texts",
                        *[c["column_name"] for c in columns])


def file_quarantine(records: DataFrame) -> DataFrame:
    """file_name, first_bad_line, bad_lines for every file holding a bad record."""
    return (
        records.filter(F.col("bad"))
        .groupBy("file_name")
        .agg(F.min("line_number").alias("first_bad_line"), F.count(F.lit(1)).alias("bad_lines"))
    )


def accepted_rows(records: DataFrame, quarantine: DataFrame, columns: list[dict]) -> DataFrame:
    """Typed flat rows of every file without a bad record, with source_file = file_name."""
    good = records.join(quarantine.select("file_name"), "file_name", "left_anti")
    return good.select(*[F.col(c["column_name"]) for c in columns], F.col("file_name").alias("source_file"))


def load_flat_csv(lines: DataFrame, columns: list[dict]) -> tuple[DataFrame, DataFrame]:
    """(accepted flat rows, quarantined files) of raw CSV export lines under the declared columns."""
    records = parsed_records(lines, columns)
    quarantine = file_quarantine(records)
    return accepted_rows(records, quarantine, columns), quarantine


def dq_decimal(lines: DataFrame, columns: list[dict]) -> DataFrame:
    """The misfits of ``decimal_misfits`` in raw lines."""
    return decimal_misfits(parsed_records(lines, columns), columns)


def decimal_misfits(records: DataFrame, columns: list[dict]) -> DataFrame:
    """file_name, line_number, column_name, value of numeric fields that do not fit numeric(p,s).

    Only records with the declared number of fields are checked. Extra
    fractional digits are rounded half-up and are no violation on their own.
    """
    records = records.filter(F.col("n_fields") == len(columns))
    numeric = [(i, c) for i, c in enumerate(columns) if c["data_type"].strip().lower().startswith("numeric")]
    checks = F.array(*[
        F.when(F.get("_texts", i).isNotNull() & (F.get("_texts", i) != "") & F.col(c["column_name"]).isNull(),
               F.struct(F.lit(c["column_name"]).alias("column_name"), F.get("_texts", i).alias("value")))
        for i, c in numeric
    ])
    return records.select("file_name", "line_number", F.explode(F.array_compact(checks)).alias("v")).select(
        "file_name", "line_number", "v.column_name", "v.value"
    )
