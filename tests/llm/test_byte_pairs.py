"""Chunked encoding against encoding each whole text at once, and the way back."""

import os
import random

import pytest

from pawhouse.llm.byte_pairs import codec, decode, encode, read_ranks
from tests.llm.helpers import ODD_TEXTS, words


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("chunk,overlap", [(50_000, 500), (40, 12), (7, 6)])
def test_equals_encoding_whole_texts(spark, ranks, chunk, overlap):
    r = random.Random(5)
    noise = ["".join(r.choice("ab1 '\n\ts!é😀ll") for _ in range(n)) for n in (5, 60, 700)]
    texts = [*ODD_TEXTS, *noise, " ".join(words(1, 300)), " ".join(words(1, 300))]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)] + [(None, "null id", 0)], "doc_id long, text string, ids int")
    got = decode(encode(docs, ranks, chunk, overlap), ranks).collect()
    assert len(got) == len(texts) + 1
    encoder, _ = codec(ranks)
    for row in got:
        text = texts[row.doc_id] or "" if row.doc_id is not None else "null id"
        assert row.ids == encoder.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_empty_table(spark, ranks):
    assert decode(encode(spark.createDataFrame([], "doc_id long, text string"), ranks), ranks).count() == 0
