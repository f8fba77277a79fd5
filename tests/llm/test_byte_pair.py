"""Byte-level BPE against the tiktoken library, and exact round trips."""

import os
import random
import sys

import pytest
import tiktoken

from reflexa.llm import byte_pair

ODD_TEXTS = [None, "", " ", "\n\n  x", "don't WE'LL it's", "naïve café – 東京 🙂", "a" * 5000, " " * 3000 + "b", "x\u0000y\r\n\t z", "1234567 89",
             "<|endoftext|> is text here"]


@pytest.fixture(scope="module")
def ranks():
    return byte_pair.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pair.RANK_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=byte_pair.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_same_ids_as_the_library(ranks, library):
    coder = byte_pair.BytePairCoder(ranks)
    rng = random.Random(5)
    drawn = ["".join(rng.choice("abcdeé theing \n'.,!12ß漢") for _ in range(rng.randrange(1, 400))) for _ in range(300)]
    for text in ODD_TEXTS + drawn:
        ids = coder.encode(text)
        assert ids == library.encode_ordinary(text or "")
        assert coder.decode(ids) == (text or "").encode()


def test_pieces_around_the_length_where_the_method_changes(ranks, library):
    rng = random.Random(8)
    for n in range(byte_pair.SHORT_PIECE - 3, byte_pair.SHORT_PIECE + 4):
        for letters in ("a", "ab", "etaoinshr", "é漢"):
            text = "".join(rng.choice(letters) for _ in range(n))
            assert byte_pair.merge_piece(text.encode(), ranks) == library.encode_ordinary(text)


def test_a_new_word_takes_few_steps(ranks):
    lines = 0

    def count(frame, event, _):
        nonlocal lines
        lines += event == "line"
        return count

    words = [b" thndessherhe", b" ingoaterenes", b" ouatonentith"]  # made up, so that no token is a whole word
    before = sys.gettrace()
    sys.settrace(count)
    try:
        for word in words:
            byte_pair.merge_piece(word, ranks)
    finally:
        sys.settrace(before)
    assert lines < 12 * sum(map(len, words))


def test_documents_round_trip_with_clashing_columns(spark):
    rows = [(i, text, "en", [1]) for i, text in enumerate(ODD_TEXTS)] + [(0, ODD_TEXTS[4], None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, decoded string, token_ids array<int>")
    encoded = byte_pair.encode_documents(documents)
    assert encoded.columns == ["doc_id", "text", "decoded", "token_ids"]
    got = byte_pair.decode_documents(encoded).collect()
    assert len(got) == len(rows)
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in got)


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pair.token_digests(documents).count() == 0


def test_digests_of_the_corpus(spark, sf0001, library):
    import hashlib

    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = byte_pair.corpus_token_digests(spark, sf0001).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
