"""Operators on document texts against plain counterparts. Texts are made up
for the tests; `odd_docs` has null and empty texts, repeated rows, a null id and
columns whose names the operators use themselves."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from noticeflow.llm import fingerprints, near_duplicates, quality_rules, repeated_text
from noticeflow.llm.components import connected_components
from noticeflow.llm.shingles import shingle_set
from noticeflow.llm.suffix_array import suffix_array

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_docs(spark):
    long = "a sentence that is said again and again. " * 12_000
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "é ü\nX y z"), (4, "é ü\nX y z"), (None, "no id here"), (5, long), (9, "x")]
    names = ["id", "text_key", "n", "key", "node", "kept", "marks", "stretch", "next", "words", "n_words", "shares", "_text"]
    return frame(spark, rows).select("*", *[F.lit("extra").alias(c) for c in names])


def copies(seed=4, n=120):
    """Edited copies of one text, and a few very short texts."""
    r = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(40)]
    base = [r.choice(vocabulary) for _ in range(60)]
    rows = []
    for i in range(n):
        words = list(base)
        for _ in range(r.randrange(5)):
            words[r.randrange(60)] = r.choice([*vocabulary, f"z{i}"])
        rows.append((i, " ".join(words[:r.randrange(45, 61)])))
    return rows + [(300, None), (301, ""), (302, "a b"), (303, "A  b"), (304, "a b c d e"), (305, "a b c d e f g h i j")]


def groups_by_brute_force(rows):
    sets = {}
    for i, text in rows:
        words = WORDS.findall((text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    part = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = max(part[a], part[b]), min(part[a], part[b])
                part = {i: new if p == old else p for i, p in part.items()}
    return {i: (len(sets[i]), part[i]) for i in sets}


def test_patterned_words_are_told_apart():
    """Sums of powers modulo 2^64 would take these two words for the same."""
    one, other = ("".join("ab"[(i.bit_count() + k) % 2] for i in range(1_024)) for k in (0, 1))
    assert shingle_set(one) != shingle_set(other)
    assert shingle_set(f"x {one}") != shingle_set(f"x {other}")


def test_near_duplicates_match_all_pairs(spark):
    rows = copies()
    found = near_duplicates.near_duplicates(frame(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_brute_force(rows)


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    found = near_duplicates.near_duplicates(odd_docs).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == Counter(
        [(1, 1), (2, 2), (3, 3), (4, 4), (4, 4), (None, None), (5, 5), (9, 9)])
    assert near_duplicates.near_duplicates(frame(spark, [])).count() == 0


def test_shingles_ignore_blanks_and_case():
    assert (shingle_set("a b  c\td e f") == shingle_set(" A B c d\ne f ")).all()
    assert [len(shingle_set(t)) for t in (None, "", " \n", "a", "a b c d e f", "a b c d e a b c d e")] == [0, 0, 0, 1, 2, 5]


def test_components(spark):
    links = spark.createDataFrame([(1, 2), (3, 2), (3, 4), (7, 6), (9, 9), (None, 1)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(1, 1), (2, 1), (3, 1), (4, 1), (6, 6), (7, 6)}


def test_suffix_array_matches_sorting():
    r = random.Random(1)
    for _ in range(2_000):
        text = [r.randrange(1, r.choice([2, 3, 5]) + 1) for _ in range(r.randrange(18))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def without_repeats(rows, length):
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[k:k + length] for _, b in data for k in range(len(b) - length + 1))
    out = []
    for i, b in data:
        gone = bytearray(len(b))
        for k in range(len(b) - length + 1):
            if seen[b[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        out.append((i, bytes(x for x, g in zip(b, gone) if not g), len(re.findall(b"\1+", bytes(gone)))))
    return Counter(out)


@pytest.mark.parametrize("gathered, sent", [(20_000, 32 << 20), (1, 0)])
def test_repeated_passages_match_all_windows(spark, monkeypatch, gathered, sent):
    monkeypatch.setattr(repeated_text, "GATHERED_STRINGS", gathered)
    monkeypatch.setattr(repeated_text, "MARKS_BROADCAST_BYTES", sent)
    r = random.Random(4)
    vocabulary = ["the", "of", "é", "and", *(f"w{i}" for i in range(300))]
    passage = lambda n: " ".join(r.choice(vocabulary) for _ in range(n))
    shared = [passage(r.randrange(10, 120)) for _ in range(8)]
    rows = [(1, None), (2, ""), (3, "a" * 700), (4, "ab" * 200 + "c" + "ab" * 200), (5, "x" * 99), (None, shared[0] * 2)]
    rows += [(i, " ".join(r.choice([r.choice(shared), r.choice(shared)[r.randrange(40):], passage(40)])
                          for _ in range(r.randrange(1, 5)))) for i in range(10, 80)]
    rows += rows[-2:]
    found = repeated_text.remove_repeats(frame(spark, rows), length=100).collect()
    assert Counter((x.doc_id, bytes(x.kept), len(x.removed)) for x in found) == without_repeats(rows, 100)


def test_repeated_passages_of_odd_rows(spark, odd_docs):
    found = {r.doc_id: r for r in repeated_text.remove_repeats(odd_docs).collect()}
    assert bytes(found[5].kept) == b"" and [tuple(x) for x in found[5].removed] == [(0, 12_000 * 41)]
    assert bytes(found[1].kept) == b"" and bytes(found[None].kept) == b"no id here"
    assert repeated_text.remove_repeats(frame(spark, [])).count() == 0


def plain_measures(text):
    words = WORDS.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
    runs = list(zip(words, words[1:], words[2:]))
    count = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_quality_measures(spark, odd_docs):
    r = random.Random(2)
    rows = [(i, "".join(r.choice(["a", "the", " ", "\n", " a b c ", "#", "é "]) for _ in range(r.randrange(200)))) for i in range(100)]
    for docs in (frame(spark, rows), odd_docs, frame(spark, [])):
        found = quality_rules.judge_quality(docs).collect()
        got = Counter((x.doc_id, x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) for x in found)
        assert got == Counter((x.doc_id, *plain_measures(x.text)) for x in docs.collect())
        assert all(x.base_failed == (x.n_words < 50 or x.n_repeat_words * 2 > x.n_words) and x.kept <= (not x.base_failed) for x in found)


def test_quality_keeps_good_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = quality_rules.judge_quality(spark.read.parquet(f"{folder}/documents.parquet")).join(labels, "doc_id")
    rows = judged.where("NOT base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    kept = {r.quality: r.kept for r in rows}
    assert kept[1] > 0.97 and kept[0] < 0.2


def test_long_documents_are_judged_like_others(spark):
    r = random.Random(5)
    text = " ".join(r.choice(["the", "of", *[f"word{r.randrange(10**6)}"] * 6]) for _ in range(120_000))
    found = quality_rules.judge_quality(frame(spark, [(1, text), (2, "the same words " * 40_000)])).collect()
    assert {x.doc_id: (x.n_words, x.kept) for x in found} == {1: (120_000, True), 2: (120_000, False)}


def test_fingerprints_follow_edits(spark):
    rows = [(5, "abcdef"), (1_000_000, "é\nü x. y"), (7, None), (-3, ""), (6, "same."), (8, "same."), (None, "abc")]
    found = {r.doc_id: r for r in fingerprints.fingerprint_edits(frame(spark, rows)).collect()}
    order = sorted([(i, t or "") for i, t in rows if i is not None], reverse=True)
    for (i, text), (j, after) in zip(order, order[1:] + order[:1]):
        third = len(text) // 3
        assert found[i].edited == text[:len(text) - third] + after[:third]
        assert (found[i].near_next == 1) == (text == after) == (found[i].fingerprint == found[j].fingerprint)
    assert found[None].edited == "ab" and found[None].near_next is None
    one = fingerprints.fingerprint_edits(frame(spark, [(5, "abcdef")])).first()
    assert one.edited == "abcdab" and one.near_next == 1
    assert fingerprints.fingerprint_edits(frame(spark, [])).count() == 0


def test_fingerprints_add_up(spark):
    row = spark.sql("SELECT 'One. Two. Three.' AS whole, 'Two. Three.' AS part, 'One.' AS rest, 'Three. One. Two.' AS turned")
    v = {c: fingerprints.vector(F.col(c)) for c in row.columns}
    got = row.select((fingerprints.plus(v["part"], v["rest"]) == v["whole"]), (fingerprints.minus(v["whole"], v["rest"]) == v["part"]),
                     v["turned"] == v["whole"], v["part"] == v["whole"]).first()
    assert tuple(got) == (True, True, True, False)


@pytest.mark.parametrize("sizes", [(10, 100, 1_000), (10_000, 100_000)])
def test_likeness_is_near_the_share_of_common_sentences(spark, sizes):
    r = random.Random(3)
    rows = []
    for n in sizes:
        a = [f"sentence {r.random()}." for _ in range(n)]
        rows += [(" ".join(a), " ".join(a[:n - n * k // 4] + [f"new {r.random()}." for _ in range(n * k // 4)]), 1 - k / 4) for k in range(5)]
    pairs = spark.createDataFrame(rows, "a string, b string, want double").withColumns(
        {"x": fingerprints.vector(F.col("a")), "y": fingerprints.vector(F.col("b"))})
    found = pairs.select("want", fingerprints.likeness(F.col("x"), F.col("y")).alias("got")).collect()
    errors = defaultdict(list)
    for x in found:
        errors[x.want].append(abs(x.got - x.want))
    assert all(sum(e) / len(e) < 0.25 for e in errors.values()) and max(errors[1.0]) == 0


