"""Sequence files against the tokenizers library run on whole texts."""

import os
import zlib

import numpy as np
import pytest

from pawhouse.llm.sequence_files import PartEncoder, SequenceReader, load_tokenizer, read_documents, write_sequences
from tests.llm.helpers import ODD_TEXTS, words


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def whole(tokenizer, text):
    return load_tokenizer(tokenizer).encode(text or "", add_special_tokens=False).ids


# Made-up texts with white space of many kinds around the places where parts are cut.
SPACED = ["a b  c  d  e\x1c f \x1cg  h  i\x85 j", " a", "a ", "'s 's ' s don 't", "<|endoftext|> a <|endoftext|>", "a \n b\n c \t d", "1 2 3,4 . 5"]


def test_parts_encode_like_whole_texts(tokenizer):
    texts = [t or "" for t in ODD_TEXTS] + SPACED + [" ".join(words(3, 500))]
    encoder = PartEncoder(tokenizer, 2)
    for _ in range(2):
        assert [np.frombuffer(ids, np.uint16).tolist() for ids in encoder.encode(texts)] == [whole(tokenizer, t) for t in texts]


def test_files_give_back_all_ids(spark, tokenizer):
    texts = ODD_TEXTS + SPACED + [" ".join(words(k, 40 * k)) for k in range(20)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    shards = write_sequences(spark, docs, tokenizer, 2, length=16, sequences=3)
    got = {r.doc_id: r for r in read_documents(shards).collect()}
    start, all_ids = 0, []
    for k, text in enumerate(texts):
        ids = [*whole(tokenizer, text), 2]
        assert (got[k].start, got[k].n_tokens, got[k].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        all_ids += ids
    files = sorted(shards.collect(), key=lambda r: r.shard)
    assert all_ids == [i for f in files for ids in SequenceReader(f.sequences_file).read(0, f.n_tokens) for i in ids.tolist()]
    masks = [SequenceReader(f.sequences_file).file.read_all()["mask"] for f in files]
    assert sum(sum(m) for column in masks for m in column.to_pylist()) == len(all_ids)


def test_repeated_rows_null_ids_and_an_empty_table(spark, tokenizer):
    docs = spark.createDataFrame([(5, "b"), (5, "b"), (None, "a b"), (5, None)], "doc_id long, text string")
    got = sorted((r.start, r.doc_id, r.n_tokens) for r in read_documents(write_sequences(spark, docs, tokenizer, 2)).collect())
    assert got[0] == (0, None, 3) and sorted(r[2] for r in got[1:]) == [1, 2, 2] and {r[1] for r in got[1:]} == {5}
    assert read_documents(write_sequences(spark, docs.limit(0), tokenizer, 2)).count() == 0
