"""Stages of the corpus pipeline together. Texts are made up for the tests."""

import random
from collections import Counter

import corpus_pipeline


def words(seed, n):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(10**5)}" for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")


def test_one_of_several_equal_rows_keeps_its_text(spark):
    a, b, c, d = (words(k, 100) for k in range(4))
    docs = frame(spark, [(1, a), (1, a), (None, b), (None, b), (2, c), (None, c), (3, c + " end"), (4, d), (4, words(9, 100))])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    found = corpus_pipeline.remove_repeated_passages(spark, kept, "").collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter([(1, a), (None, b), (2, c), (4, d), (4, words(9, 100))])


def test_repeated_passages_of_over_fifty_words_go(spark):
    long, letters, short = words(1, 51), " ".join(random.Random(2).choices("abcdefgh", k=51)), words(3, 40)
    rows = [(i, f"{words(10 + i, 60)}\n{p}\n{words(30 + i, 60)}") for i, p in enumerate([long, long, letters, letters, short, short])]
    found = {r.doc_id: r.text for r in corpus_pipeline.remove_repeated_passages(spark, frame(spark, rows), "").collect()}
    assert all(p not in found[i] and words(10 + i, 59) in found[i] for i, p in enumerate([long, long, letters, letters]))
    assert all(found[i] == rows[i][1] for i in (4, 5))
