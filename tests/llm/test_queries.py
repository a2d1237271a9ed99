"""The digests of the corpus queries over small tables with odd rows, against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import pytest
from tokenizers import Tokenizer

from pawhouse.llm import queries
from pawhouse.llm.byte_pairs import codec, read_ranks
from tests.llm.helpers import ODD_TEXTS, words

PASSAGE = " ".join(words(77, 30))
TEXTS = [*ODD_TEXTS, " ".join(words(1, 20_000)), f"{' '.join(words(2, 50))} {PASSAGE} end", f"{PASSAGE.upper()}\nmail a@b.example or 10.0.0.1", "one two three",
         " ".join(words(3, 80)), " ".join([*words(3, 80)[:79], "x"])]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Made-up tables; every one has a column that operators use for themselves."""
    root = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": ([(k, t, ["en", "de", None][k % 3], 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, lang string, row int"),
        "benchmark": ([("a", PASSAGE), ("b", "two THREE"), ("c", None), ("d", "not in any text")], "item_id string, text string"),
        "pages": ([(k, f"http://a.example/{k % 3}", f"<p>{t}</p>" if t else t) for k, t in enumerate([None, "", "x" * 200, "x" * 200, "short", "short"])],
                  "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def by_id(frame) -> dict:
    rows = frame.collect()
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_token_digests(spark, folder):
    encoder, _ = codec(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    ids = {k: encoder.encode_ordinary(t or "") for k, t in enumerate(TEXTS)}
    assert by_id(queries.token_digests(spark, folder)) == {k: (len(x), sha(" ".join(map(str, x))), sha(TEXTS[k] or "")) for k, x in ids.items()}


def test_benchmark_contamination(spark, folder):
    items = {"a": PASSAGE, "b": "two three", "d": "not in any text"}
    expected = {}
    for k, text in enumerate(TEXTS):
        found = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        hit, names = set(), []
        for name, item in items.items():
            item = WORD.findall(item)
            size = min(10, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)}
            at = [i for i in range(len(found) - size + 1) if tuple(found[i:i + size]) in windows]
            names += [name] if at else []
            hit |= {i + j for i in at for j in range(size)}
        expected[k] = (len(found), len(hit), len(names), sha(",".join(names)), bool(hit))
    assert by_id(queries.benchmark_contamination(spark, folder)) == expected and sum(e[-1] for e in expected.values()) == 3


def test_sequence_file_digests(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected, start = {}, 0
    for k, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected[k] = (start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)
    assert by_id(queries.sequence_file_digests(spark, folder)) == expected


def test_archived_pages(spark, folder):
    payloads = [t.encode() if t else b"" for t in (None, "", f"<p>{'x' * 200}</p>", f"<p>{'x' * 200}</p>", "<p>short</p>", "<p>short</p>")]
    expected = {k: (len(p), sha(p), "revisit" if k == 3 else "response", 2 if k == 3 else None) for k, p in enumerate(payloads)}
    assert by_id(queries.archived_pages(spark, folder)) == expected


def test_page_articles(spark, folder):
    texts = ["", "", "x" * 200, "x" * 200, "short", "short"]
    assert by_id(queries.page_articles(spark, folder)) == {k: (f"http://a.example/{k % 3}", t, len(t)) for k, t in enumerate(texts)}


def test_personal_data_spans(spark, folder):
    found = by_id(queries.personal_data_spans(spark, folder))
    text = TEXTS[len(ODD_TEXTS) + 2]
    spans = ",".join(f"{kind}:{text.index(v)}:{text.index(v) + len(v)}" for kind, v in (("email", "a@b.example"), ("ip", "10.0.0.1")))
    assert found[len(ODD_TEXTS) + 2] == (1, 1, 0, 0, sha(spans), spans)
    assert all(found[k] == (0, 0, 0, 0, sha(""), "") for k in range(len(TEXTS)) if k != len(ODD_TEXTS) + 2)


def test_near_duplicate_classes_and_languages(spark, folder):
    n = len(TEXTS)
    classes = by_id(queries.near_duplicate_classes(spark, folder))
    assert classes[n - 1] == classes[n - 2] == (n - 2,) and classes[4] == classes[5] == (4,)
    found = queries.predicted_languages(spark, folder)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    for doc_id, (held_out, lang, score) in by_id(found).items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2) and 0 <= score <= 1
        assert (lang == "und") == (not any(c.isalpha() for c in TEXTS[doc_id] or ""))
    lines = by_id(queries.recurring_line_removal(spark, folder))
    assert {k: v[0] for k, v in lines.items()} == dict(enumerate(TEXTS))


def test_run_digests(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b x x x x x x"), (2, "no runs"), (3, None)], "doc_id long, text string")
    assert by_id(queries.run_digests(docs)) == {
        1: (2, 8, 6, 1, 6000, sha("0,8,2\n8,6,1\n"), sha("a b x")), 2: (0, None, None, None, None, sha(""), sha("no runs")), 3: (0, None, None, None, None, sha(""), sha(""))}
