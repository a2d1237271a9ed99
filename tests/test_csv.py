"""CSV export lines: parsing, whole-file rejection and decimal checks against a plain-Python reader."""

from __future__ import annotations

import csv
import datetime
import decimal
from collections import defaultdict

import pytest

from pawhouse.sources import csv_lines
from pawhouse.sources.tables import declared_columns, read_table
from tests.helpers import multiset, spark_rows


def _convert(text, data_type):
    """Brute-force conversion of one field; raises ValueError when it does not convert."""
    t = data_type.lower()
    if t.startswith("varchar") or t == "text":
        return text
    if text is None or text == "":
        return None
    if t in ("integer", "bigint"):
        v = int(text.strip())
        limit = 2**31 if t == "integer" else 2**63
        if not -limit <= v < limit:
            raise ValueError("out of range")
        return v
    if t == "date":
        m, d, y = text.split("/")
        if len(y) != 4:
            raise ValueError("year")
        return datetime.date(int(y), int(m), int(d))
    p, s = (int(x) for x in t[t.index("(") + 1:t.index(")")].split(","))
    try:
        v = decimal.Decimal(text.strip()).quantize(decimal.Decimal(1).scaleb(-s), rounding=decimal.ROUND_HALF_UP)
    except decimal.InvalidOperation as e:
        raise ValueError("not a number") from e
    if not v.is_finite() or len(str(abs(v).to_integral_value(decimal.ROUND_DOWN)).lstrip("0")) > p - s:
        raise ValueError("too large")
    return v


def _brute_force(lines, columns):
    by_file = defaultdict(list)
    for f, n, line in lines:
        by_file[f].append((n, line))
    rows, quarantine, bad_decimals = [], {}, []
    for f, items in by_file.items():
        parsed, bad = [], []
        for n, line in sorted(items):
            if n == 1:
                continue
            fields = next(csv.reader([line], quoting=csv.QUOTE_NOTNULL))
            if len(fields) != len(columns):
                bad.append(n)
                continue
            try:
                values = []
                for text, c in zip(fields, columns):
                    values.append(_convert(text, c["data_type"]))
                parsed.append(tuple(values) + (f,))
            except (ValueError, decimal.InvalidOperation):
                bad.append(n)
            for text, c in zip(fields, columns):
                if c["data_type"].startswith("numeric") and text:
                    try:
                        _convert(text, c["data_type"])
                    except ValueError:
                        bad_decimals.append((f, n, c["column_name"], text))
        if bad:
            quarantine[f] = (min(bad), len(bad))
        else:
            rows.extend(parsed)
    return rows, quarantine, bad_decimals


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_csv_load_matches_plain_reader(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    lines = read_table(spark, folder, "flat_csv_lines")
    columns = declared_columns(read_table(spark, folder, "column_specs"))
    rows, quarantine = csv_lines.load_flat_csv(lines, columns)
    exp_rows, exp_quarantine, exp_decimals = _brute_force(spark_rows(lines, ["file_name", "line_number", "line"]),
                                                          columns)
    assert {r[0]: (r[1], r[2]) for r in quarantine.collect()} == exp_quarantine
    assert multiset(spark_rows(rows)) == multiset(exp_rows)
    assert multiset(spark_rows(csv_lines.dq_decimal(lines, columns))) == multiset(exp_decimals)


def test_quoting_rules_on_hand_made_lines(spark):
    # Made-up three-column export lines for the test.
    columns = [{"column_name": "id", "data_type": "bigint"}, {"column_name": "name", "data_type": "varchar(20)"},
               {"column_name": "price", "data_type": "numeric(10,2)"}]
    lines = spark.createDataFrame([
        ("a.csv", 1, "id,name,price"),
        ("a.csv", 2, '1,"",12.345'),
        ("a.csv", 3, '2,,"7"'),
        ("a.csv", 4, '3,"say ""hi"", twice",0.5'),
        ("b.csv", 1, "id,name,price"),
        ("b.csv", 2, "4,x,1"),
        ("b.csv", 3, "5,y"),
        ("c.csv", 1, "id,name,price"),
        ("c.csv", 2, "x6,z,1"),
        ("c.csv", 3, "7,z,123456789.99"),
    ], "file_name string, line_number long, line string")
    rows, quarantine = csv_lines.load_flat_csv(lines, columns)
    got = sorted(spark_rows(rows))
    assert got == [
        (1, "", decimal.Decimal("12.35"), "a.csv"),
        (2, None, decimal.Decimal("7.00"), "a.csv"),
        (3, 'say "hi", twice', decimal.Decimal("0.50"), "a.csv"),
    ]
    assert sorted(spark_rows(quarantine)) == [("b.csv", 3, 1), ("c.csv", 2, 2)]


def test_spark_csv_reader_agrees_with_line_parser(spark, small, tmp_path):
    from pawhouse.sources.tables import read_flat_csv

    lines = read_table(spark, small, "flat_csv_lines")
    columns = declared_columns(read_table(spark, small, "column_specs"))
    rows, quarantine = csv_lines.load_flat_csv(lines, columns)
    bad = {r[0] for r in quarantine.collect()}
    by_file = {}
    for f, n, line in sorted(spark_rows(lines, ["file_name", "line_number", "line"])):
        by_file.setdefault(f, []).append(line)
    good = sorted(f for f in by_file if f not in bad)[:3]
    folder = tmp_path / "csv"
    folder.mkdir()
    for f in good:
        (folder / f).write_text("\n".join(by_file[f]) + "\n", encoding="utf-8")
    got = read_flat_csv(spark, str(folder))
    want = rows.filter(rows.source_file.isin(good))
    assert multiset(spark_rows(got)) == multiset(spark_rows(want))


def test_empty_first_field_and_quotes_inside_text(spark):
    """Made-up lines: an empty first field, a quote inside unquoted text, and a quoted comma."""
    columns = [{"column_name": "id", "data_type": "bigint"}, {"column_name": "name", "data_type": "text"},
               {"column_name": "price", "data_type": "numeric(4,2)"}]
    texts = ["id,name,price", ',5" tape,1.5', '7,"a ""b"", c",', '8,"x" y "z",2', ',,', '"","",""', ',b,12345']
    lines = spark.createDataFrame([("f", n + 1, t) for n, t in enumerate(texts)], "file_name string, line_number long, line string")
    got = {r.line_number: (r.bad, r.id, r.name) for r in csv_lines.parsed_records(lines, columns).collect()}
    assert got == {2: (False, None, '5" tape'), 3: (False, 7, 'a "b", c'), 4: (False, 8, '"x" y "z"'), 5: (False, None, None),
                   6: (False, None, ""), 7: (True, None, "b")}
    assert [(r.line_number, r.value) for r in csv_lines.dq_decimal(lines, columns).collect()] == [(7, "12345")]
