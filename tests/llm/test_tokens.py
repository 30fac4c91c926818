import zlib

import numpy as np
import pytest
from loadwright.llm import token_blocks, token_counts
from tokenizers import Tokenizer


def encoded(documents, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return [(r.doc_id, r.text or "", tokenizer.encode(r.text or "", add_special_tokens=False).ids)
            for r in documents.collect()]


@pytest.mark.parametrize("common_words", [0, 40, 1 << 18])
def test_counts_match_the_tokenizer(documents, vocabulary, common_words):
    found = token_counts.token_counts(documents, vocabulary, common_words=common_words).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        ((k, len(t.encode()), len(ids)) for k, t, ids in encoded(documents, vocabulary)), key=str)


def test_counts_of_nothing(nothing, vocabulary):
    assert token_counts.token_counts(nothing, vocabulary).collect() == []


def test_blocks_round_trip(spark, documents, vocabulary, tmp_path):
    path = str(tmp_path / "blocks")
    token_blocks.write_token_blocks(documents, path, vocabulary, 1)
    found = sorted(token_blocks.read_token_index(spark, path).collect(), key=lambda r: r.start)
    keys = [r.doc_id for r in found]
    assert keys == sorted(keys, key=lambda k: (k is not None, k))
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1].tolist()]
    expected = sorted(((k, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4").tobytes()))
                       for k, _, ids in encoded(documents, vocabulary)), key=str)
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in found), key=str) == expected
    first = next(ids for k, _, ids in encoded(documents, vocabulary) if k == 1)
    start = next(r.start for r in found if r.doc_id == 1)
    assert token_blocks.read_ids(spark, path, start + 3, 20).tolist() == first[3:23]


def test_blocks_of_nothing(spark, nothing, vocabulary, tmp_path):
    token_blocks.write_token_blocks(nothing, str(tmp_path / "none"), vocabulary, 1)
    assert token_blocks.read_token_index(spark, str(tmp_path / "none")).collect() == []


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packing_any_width(bits):
    values = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype(np.uint32)
    packed = token_blocks.pack(values, bits)
    assert len(packed) == -(-1000 * bits // 8)
    assert (token_blocks.unpack(packed, bits, 123, 456) == values[123:579]).all()
