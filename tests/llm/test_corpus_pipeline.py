"""Stages of the corpus pipeline on small tables."""

from corpus_pipeline import STAGES, identify_language, run
from pawhouse.llm.byte_pairs import codec, read_ranks
from pawhouse.llm.queries import tokenizer_file
from tests.llm.helpers import ODD_TEXTS, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_unlabelled_texts_with_letters_stay(spark):
    docs = spark.createDataFrame([(k, None, t) for k, t in enumerate(ODD_TEXTS)], "doc_id long, lang string, text string")
    got = {r.doc_id: r.lang for r in identify_language(spark, docs, "").collect()}
    assert got == {k: None for k, t in enumerate(ODD_TEXTS) if any(c.isalpha() for c in t or "")}


def test_missing_labels_are_learned_from_the_others(spark):
    rows = [(0, "xx", "the cat sat on the mat"), (1, "yy", "der hund und die katze"), (2, None, "the mat"), (3, None, "12")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    assert {r.doc_id: r.lang for r in identify_language(spark, docs, "").collect()} == {0: "xx", 1: "yy", 2: "xx"}


def _corpus(spark, folder: str) -> list[tuple]:
    """Made-up documents: own texts, a line that all share, near copies, a benchmark passage, and odd rows."""
    line, passage = "All rights reserved by the owners", " ".join(words(900, 40))
    texts = [f"{' '.join(words(k, 120))}\n{line}" for k in range(8)]
    texts += [" ".join([*words(50, 150)[:149], f"edit{k}"]) for k in range(6)]
    texts += [f"{' '.join(words(60, 60))} {passage}", line, None, "", "1 2 3", " ".join(words(70, 30_000))]
    rows = [(k, t, None if k % 2 else "xx", "web", 0) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return rows


def test_every_stage_takes_effect(spark, tmp_path):
    rows = _corpus(spark, str(tmp_path))
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    texts = {r[0]: r[1] for r in rows}
    assert kept[0] == {k: t for k, t in texts.items() if any(c.isalpha() for c in t or "")}
    assert kept[1] == {k: t.split("\n")[0] for k, t in kept[0].items() if k != 15}
    assert kept[2] == {k: t for k, t in kept[1].items() if k not in range(9, 14)}
    assert kept[3] == {k: t for k, t in kept[2].items() if k != 14}
    tokens = {r.doc_id: r.ids for r in run(spark, str(tmp_path)).collect()}
    encoder, _ = codec(read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    assert tokens == {k: encoder.encode_ordinary(t) for k, t in kept[3].items()}


def test_stages_take_empty_tables_and_rows_without_ids(spark, tmp_path):
    rows = [r for r in _corpus(spark, str(tmp_path)) if r[0] in (1, 14)]
    for some in ([], [(None, *r[1:]) for r in rows]):
        docs = spark.createDataFrame(some, SCHEMA)
        for _, stage in STAGES:
            docs = stage(spark, docs, str(tmp_path))
        assert docs.count() == 0
