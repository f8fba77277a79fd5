"""Token store: the library's ids, exact round trips, checkpoints and damage."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from reflexa.llm import token_store
from reflexa.llm.range_coder import CHECKPOINT_STEPS, LANES, RangeCoder, Table, scaled_frequencies


@pytest.fixture(scope="module")
def tokenizer():
    made = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER_FILE))
    made.encode_special_tokens = True
    return made


@pytest.mark.parametrize("size", [0, 1, LANES - 1, LANES, LANES + 1, 3 * CHECKPOINT_STEPS * LANES + 77])
def test_block_round_trip(size):
    rng = np.random.default_rng(size)
    ids = np.minimum(rng.zipf(1.3, size), 40_000).astype(np.uint32)
    coder = RangeCoder(Table(scaled_frequencies(np.bincount(ids, minlength=50_000))))
    block = coder.encode(ids)
    assert (coder.decode(block) == ids).all()
    if size > 2 * CHECKPOINT_STEPS * LANES:
        assert len(block) < 2 * size
        step = CHECKPOINT_STEPS * LANES
        assert (coder.decode(block, 1, 2) == ids[step : 2 * step]).all()
        damaged = bytearray(block)
        damaged[len(damaged) // 2] ^= 4
        with pytest.raises(ValueError, match="checksum"):
            coder.decode(bytes(damaged))


def test_one_id_only():
    ids = np.full(5000, 7)
    coder = RangeCoder(Table(scaled_frequencies(np.bincount(ids))))
    assert (coder.decode(coder.encode(ids)) == 7).all()


def check(spark, documents, path, tokenizer):
    token_store.encode_words(documents).write.parquet(f"{path}/encoded")
    token_store.write_store(spark.read.parquet(f"{path}/encoded"), f"{path}/store")
    got = token_store.read_store(spark, f"{path}/store").orderBy("start").collect()
    rows = documents.select("doc_id", "text").collect()
    wanted = sorted(((r.doc_id, np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for r in rows),
                    key=lambda x: (x[0] is not None, x[0] or 0))
    assert [r.doc_id for r in got] == [d for d, _ in wanted]
    start = 0
    for r in got:
        assert r.start == start
        assert (r.doc_id, bytes(r.ids)) in wanted
        start += r.n_tokens
    assert sorted(bytes(r.ids) for r in got) == sorted(ids for _, ids in wanted)


def test_odd_texts(spark, scratch, tokenizer):
    texts = [None, "", "  \n ", "Don't STOP", "<|endoftext|> a<|startoftext|>", "été ΣΑΣ İx", "1234 $$$ a,b", "x\u0085y z w", "w" * 3000, "Don't STOP", "\x00a\x7fb\xad c\xa0d ÀÉß¿µ½²", "ǅ ﬁ e\u0301 x\u1e9b\u0323"]
    rows = [(i * 7 % 12, t, 5) for i, t in enumerate(texts)] + [(None, "no id", 5)]
    check(spark, spark.createDataFrame(rows, "doc_id long, text string, ids int"), scratch, tokenizer)


def test_empty_table(spark, scratch, tokenizer):
    check(spark, spark.createDataFrame([], "doc_id long, text string"), scratch, tokenizer)


def test_digests_of_the_corpus(spark, sf0001, tokenizer):
    got = {r.doc_id: r for r in token_store.stored_token_digests(spark, sf0001).collect()}
    start = 0
    for r in spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect():
        ids = [*tokenizer.encode(r.text, add_special_tokens=False).ids, 2]
        assert tuple(got[r.doc_id]) == (r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
