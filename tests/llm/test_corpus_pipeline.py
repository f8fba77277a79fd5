"""The corpus pipeline over a small corpus whose faults the test knows."""

import hashlib
import os
import random

import tiktoken

import corpus_pipeline
from reflexa.llm import byte_pair


def test_stages_take_effect_and_keep_clean_documents(spark, scratch):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choice("aeiounrstlmd") for _ in range(rng.randrange(2, 9))) for _ in range(900)]
    draw = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    clean = {k: draw(80) for k in range(40)} | {60: draw(200_000)}
    passage, item = draw(50), draw(20)
    texts = clean | {50: clean[3], 51: clean[4] + " end", 52: f"{draw(30)} {passage} {draw(30)}", 53: f"{draw(30)} {passage} {draw(30)}", 54: f"{draw(30)} {item} {draw(30)}", 55: None, 56: "12 34 --"}
    clashing = ["score", "items", "data", "spans", "kept", "rejected", "a`b", "c.d"]
    rows = [(k, t, "en", "made up", len(t or ""), *(f"{c} {k}" for c in clashing)) for k, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c.replace('`', '``')}` string" for c in clashing)
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert all(r[c] == f"{c} {k}" for k, r in got.items() for c in clashing)
    assert got.keys() == texts.keys() - {50, 51, 55, 56}
    assert all(got[k].text == t for k, t in clean.items())
    assert passage in got[52].text and passage not in got[53].text
    assert item not in got[54].text and got[54].n_chars == len(got[54].text) > 100
    library = tiktoken.Encoding("test", pat_str=byte_pair.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=byte_pair.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pair.RANK_FILE)))
    assert all(library.decode(r.token_ids) == r.text for r in got.values())
    assert all(r.decoded_sha256 == hashlib.sha256(r.text.encode()).hexdigest() for r in got.values())


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch)
    assert got.count() == 0 and got.columns == ["doc_id", "text", "lang", "token_ids", "decoded_sha256"]
