"""What each stage of the corpus pipeline does to a few made-up documents."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(words))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], SCHEMA)


def _texts(df) -> Counter:
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_texts_without_letters_go(spark):
    docs = _docs(spark, [(1, _prose(1, 30)), (2, "12 !"), (3, None), (None, _prose(2, 30)), (1, _prose(3, 30))])
    assert _texts(P.known_language(spark, docs, "")) == Counter([(1, _prose(1, 30)), (None, _prose(2, 30)), (1, _prose(3, 30))])


def test_one_of_each_group_stays(spark):
    a, b = _prose(1, 60), _prose(2, 60)
    docs = _docs(spark, [(1, a), (2, a + " end"), (3, b), (4, ""), (None, a)])
    assert _texts(P.one_of_each_group(spark, docs, "")) == Counter([(1, a), (3, b), (4, ""), (None, a)])


def test_repeated_passages_go_once(spark):
    passage, first, second = _prose(1, 40), "first text here", "second other text"
    docs = _docs(spark, [(1, first), (1, second), (2, passage), (3, f"new {passage}"), (None, passage), (4, None)])
    got = P.without_repeated_passages(spark, docs, "")
    assert _texts(got) == Counter([(1, first), (1, second), (2, passage), (3, "new "), (None, passage), (4, "")])
    assert {r.n_chars for r in got.where("doc_id = 3").collect()} == {4}


def test_documents_with_benchmark_items_go(spark, scratch_dir):
    item, clean = _prose(1, 30), _prose(2, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = _docs(spark, [(1, clean), (1, f"x {item}"), (None, item), (None, clean), (2, None)])
    assert _texts(P.without_benchmark_items(spark, docs, scratch_dir)) == Counter([(1, clean), (None, clean), (2, None)])


def test_every_word_is_packed(spark):
    docs = _docs(spark, [(1, _prose(1, 50)), (2, _prose(2, 7)), (3, ""), (2, _prose(3, 5)), (None, "a b")])
    assert sum(r.words for r in P.packed_sequences(spark, docs, "").collect()) == 64
