"""Boilerplate lines go, clean lines and copies stay."""

import random

from pawhouse.llm.line_templates import drop_recurring_lines
from tests.llm.helpers import ODD_TEXTS, words


def line(seed, n=20):
    return " ".join(words(seed, n))


def test_drops_templates_that_recur_in_different_documents(spark):
    passage = line(900, 60)
    texts = [f"{line(k)}\n{passage}\nPage {k} of 17 printed on 2024-01-{k + 10}\n{line(k + 100)}" for k in range(6)]
    copies = ["\n".join(line(s) for s in range(500, 505))] * 8
    edited = passage.split()
    edited[40] = "changed"
    texts += [*copies, f"{line(300)}\n{' '.join(edited)}", *ODD_TEXTS]
    rows = [(k, t, 1) for k, t in enumerate(texts)]
    got = {r.doc_id: r for r in drop_recurring_lines(spark, spark.createDataFrame(rows, "doc_id long, text string, at int")).collect()}
    assert len(got) == len(texts)
    for k in range(6):
        assert got[k].text == f"{line(k)}\n{line(k + 100)}" and (got[k].n_lines, got[k].n_dropped) == (4, 2)
    assert got[14].text == line(300)
    for k in [*range(6, 14), *range(15, len(texts))]:
        assert got[k].text == texts[k] and got[k].n_dropped == 0


def test_empty_table_and_repeated_rows(spark):
    assert drop_recurring_lines(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
    same = spark.createDataFrame([(None, line(1) + "\n" + line(2))] * 5, "doc_id long, text string")
    assert {r.n_dropped for r in drop_recurring_lines(spark, same).collect()} == {0}


def test_numbers_lines_after_empty_texts_and_lines(spark):
    texts = [t for k in range(4) for t in ("", f"{line(k)}\n", None, f"\n\n{line(900)}\n{line(k + 50)}\n")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.text for r in drop_recurring_lines(spark, docs).collect()}
    assert got == {k: t and t.replace(line(900) + "\n", "") for k, t in enumerate(texts)}


def test_fields_of_short_lines_are_generalised(spark):
    # Made-up names and lines.
    people = ["Anna Meyer", "Bo Li", "Cy Diaz", "Dee Roy", "Eve Orr"]
    own = {k: line(k, 80) for k in range(5)}
    texts = [f"{own[k]}\nWritten by {who} for the sports desk\nSee also: {words(k + 40, 1)[0]} etc" for k, who in enumerate(people)]
    texts += [f"{line(50 + k, 80)}\nWritten by {line(70 + k, 6)}" for k in range(4)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {k: own.get(k, t) for k, t in enumerate(texts)}


def test_clashing_columns_and_long_texts_stay(spark):
    long = line(1, 300_000)
    docs = spark.createDataFrame([(1, long, "a", 7), (2, "x y", "b", 8)], "doc_id long, text string, row string, dropped int")
    got = drop_recurring_lines(spark, docs).collect()
    assert sorted((r.doc_id, r.row, r.dropped) for r in got) == [(1, "a", 7), (2, "b", 8)] and {r.text for r in got} == {long, "x y"}


def test_lines_of_large_groups_of_edited_copies_stay(spark):
    """Copies are one document, whoever else shares the line; a line in three different documents goes from all."""
    r, base = random.Random(5), [words(k + 800, 40) for k in range(6)]
    texts = []
    for k in range(150):
        copy = [list(part) for part in base]
        for _ in range(3):
            copy[r.randrange(6)][r.randrange(40)] = f"edit{k}"
        texts.append("\n".join(map(" ".join, copy)))
    shared = "All of it is free to use"
    texts = [f"{t}\n{shared}" for t in texts] + [f"{line(600, 90)}\n{shared}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.n_dropped for r in drop_recurring_lines(spark, docs).collect()} == {0}
    more = docs.unionByName(spark.createDataFrame([(999, f"{line(601, 90)}\n{shared}")], docs.schema))
    assert {r.n_dropped for r in drop_recurring_lines(spark, more).collect()} == {1}
