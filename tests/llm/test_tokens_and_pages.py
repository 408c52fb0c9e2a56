"""Tokenizers against their libraries, packed files, web pages, URL rules and
mixing. Texts, pages and addresses are made up for the tests."""

import base64
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from noticeflow.llm import bpe_sql, mixing, page_text, token_counts, token_files, url_rules
from noticeflow.llm.packed_ids import pack, unpack
from noticeflow.llm.pretokens import SPLIT, PieceCache
from noticeflow.sources.store import new_work_dir

R = random.Random(1)
TEXTS = [None, "", " ", "   ", " a", "a ", "a  b", "a \n b\n\n  c   d  ", "a\n b", "a\n ", "!\x1c b", "it's 'S", "é ü ß\u3000 x \xa0 y",
         "<|endoftext|>x <|endoftext|> y", "a<|endoftext|>  b<|endoftext|>\n", "漢字かな😀" * 20, "a" * 1_500,
         "".join(R.choice("ththeinaaaa") for _ in range(1_200)), "the end, of the tale. " * 9_000]
FOLDER = os.environ.get("TOKENIZER_DIR", "")
JSON, RANKS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id")]
    names = ["id", "ids", "n_tokens", "shard", "first", "packed"]
    return spark.createDataFrame(rows, "doc_id long, text string").select("*", *[F.lit("extra").alias(c) for c in names])


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_counts_equal_the_library(docs, empty):
    library = Tokenizer.from_file(JSON)
    found = token_counts.count_tokens(docs, JSON).collect()
    want = [(r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect()]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_bytes, r.n_tokens)) for r in found)
    assert all(r.over_limit == (r.n_tokens > 512) for r in found)
    assert token_counts.count_tokens(empty, JSON).count() == 0


def test_sql_encoding_equals_the_library_and_decodes(docs, empty):
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, open(RANKS, "rb"))}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    once = bpe_sql.encode(docs, RANKS, decoded=True).collect()
    twice = bpe_sql.decode(bpe_sql.encode(docs, RANKS), RANKS).collect()
    want = sorted(str((r.doc_id, library.encode_ordinary(r.text or ""), (r.text or "").encode())) for r in docs.collect())
    for found in (once, twice):
        assert sorted(str((r.doc_id, r.ids, bytes(r.decoded))) for r in found) == want
    assert bpe_sql.decode(bpe_sql.encode(empty, RANKS), RANKS).count() == 0


def test_decoding_looks_tokens_up_without_a_query():
    bpe = bpe_sql.SqlBpe(open(RANKS, "rb").read())
    words = [" the", "漢字", "zqxj"]
    ids = [np.frombuffer(found, "<i4").tolist() for found in bpe.encode_words(words)]
    bpe.db.close()
    lists = pa.array([ids[0], None, [], [*ids[1], None, 10**9, -1], ids[2]], pa.list_(pa.int32()))
    assert bpe.decode(lists) == [b" the", b"", b"", "漢字".encode(), b"zqxj"]
    assert bpe.decode(lists.slice(3)) == ["漢字".encode(), b"zqxj"]


def test_packing_round_trip():
    r = np.random.default_rng(0)
    for ids in ([], [5], [0] * 3000, [2**32 - 1, 0, 7], r.integers(0, 50257, 10_000), (r.pareto(1, 30_000) * 100).clip(0, 2**32 - 1)):
        ids = np.array(ids, np.uint32)
        assert np.array_equal(unpack(pack(ids)), ids)
    assert len(pack(np.full(1 << 16, 40_000, np.uint32))) < 2_000


def test_joined_words_have_the_ids_of_the_library():
    random.seed(5)
    signs = [" ", " ", "a", "b\u00e9", "\n", "\u3000", "'s", "<|endoftext|>", "1", "-", "\u0120"]
    texts = ["".join(random.choices(signs, k=12)) for _ in range(2_000)]  # made up for the test
    with open(JSON, "rb") as f:
        found = token_files._encoder(f.read()).values(texts)
    library = Tokenizer.from_file(JSON)
    assert [b"".join(v) for v in found] == [np.array(library.encode(t).ids, "<u4").tobytes() for t in texts]
    assert [token_files.is_word(p) for p in (" a", " a\nb", " ", "", "a", " a b", " a\n", " \na")] == [True] * 2 + [False] * 6


def test_words_reach_the_library_in_short_texts(monkeypatch):
    """Long texts take it more time for each word."""
    sizes = []

    class Library:
        def __init__(self, own):
            self.own = own

        def get_vocab(self):
            return self.own.get_vocab()

        def encode_batch_fast(self, texts, **options):
            sizes.extend(map(len, texts))
            return self.own.encode_batch_fast(texts, **options)

    class Source:
        @staticmethod
        def from_buffer(data):
            return Library(Tokenizer.from_buffer(data))

    monkeypatch.setattr("tokenizers.Tokenizer", Source)
    text = " ".join(f"word{i}" for i in range(5_000))
    with open(JSON, "rb") as f:
        found = list(token_files._encoder.__wrapped__(f.read()).values([text]))
    assert b"".join(found[0]) == np.array(Tokenizer.from_file(JSON).encode(text).ids, "<u4").tobytes()
    assert max(sizes) < 1_000 and len(sizes) < 500


def test_pieces_are_encoded_once_and_after_a_failure():
    asked = []

    def encode(parts):
        asked.extend(parts)
        if " bad" in parts:
            raise ValueError("bad")
        return [p.upper() for p in parts]

    cache, long = PieceCache(encode, limit=5), "x" * 65
    assert list(cache.values(["a b c b", None, "", f"b {long} c"])) == [["A", " B", " C", " B"], [], [], ["B", " " + long.upper(), " C"]]
    asked.clear()
    assert list(cache.values([f"a c {long} d"])) == [["A", " C", " " + long.upper(), " D"]]
    assert sorted(asked) == sorted([" " + long, " d", "a"])
    with pytest.raises(ValueError):
        list(cache.values(["a e bad"]))
    for text in ("a d e b", "a f g h i j", "a b j"):
        assert list(cache.values([text])) == [["A", *(" " + p.upper() for p in text.split()[1:])]]


def test_token_files_keep_order_and_ids(spark, docs, empty, monkeypatch):
    monkeypatch.setattr(token_files, "RUN_IDS", 50)
    library = Tokenizer.from_file(JSON)
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(docs, path, JSON, end_id=2)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    at = 0
    for r, x in zip(found, rows, strict=True):
        ids = [*library.encode(x.text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (x.doc_id, at, len(ids), ids)
        at += len(ids)
    token_files.write_token_files(empty, f"{path}-empty", JSON, end_id=2)
    assert token_files.read_token_files(spark, f"{path}-empty").count() == 0


RULES = [url_rules.Rule("block", "net"), url_rules.Rule("allow", "example.net", "/en/"), url_rules.Rule("block", "a.org", "/fo"),
         url_rules.Rule("allow", "b.org"), url_rules.Rule("block", "b.org")]


def test_longest_rule_wins(spark):
    want = [(None, "", "", None, "allow"), ("no address", "", "", None, "allow"),
            ("http://A.Example.NET/en/x?y=://z", "a.example.net", "/en/x", "example.net/en/", "allow"),
            ("http://example.net/en", "example.net", "/en", "net/", "block"), ("x://net", "net", "", None, "allow"),
            ("http://a.org/foo/bar#c", "a.org", "/foo/bar", "a.org/fo", "block"), ("http://a.org/f", "a.org", "/f", None, "allow"),
            ("http://ba.org/foo", "ba.org", "/foo", None, "allow"), ("http://b.org/", "b.org", "/", "b.org/", "block"), ("", "", "", None, "allow")]
    pages = spark.createDataFrame([(i, w[0], "x") for i, w in enumerate(want)], "page_id int, url string, host string")
    found = url_rules.judge_urls(pages, RULES).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == [w[1:] for w in want]
    assert url_rules.judge_urls(pages.limit(0), RULES).count() == 0


PAGE = """<html><head><title>No</title><script>var a = "</p><p>no";</script></head><body><nav><a href="/">Home</a></nav>
<div class="cookie-banner">We use cookies on this site, as all sites do nowadays.</div><article><h1>Big &amp; small</h1><p>One
 <b>two</b><br>three&nbsp;4<p>Yes.</p><div id="comments"><p>I liked this article a lot, thank you for writing it.</p></div></article><footer>&copy; us"""


def test_main_text(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "<<>< &&; </p>"), (1, "u", PAGE)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumns({"text": F.lit("x"), "page": F.lit(1)})
    found = sorted((r.page_id, r.text, r.n_chars) for r in page_text.extract(pages).collect() if r.page_id != 4)
    text = "Big & small\nOne two three 4\nYes."
    assert found == [(1, text, len(text)), (1, text, len(text)), (2, "", 0), (3, "", 0)]


@pytest.mark.parametrize("start", ["<body>", "", "<body><noscript><p>Turn scripts on</p></noscript>"])
def test_main_text_without_end_of_head(start):
    head = "<html><head><title>Big</title><noscript><img src=x>Off</noscript><meta charset=utf-8>"
    rest = PAGE[PAGE.index("<div class=\"cookie"):]
    assert page_text.main_text(head + start + rest, page_text.train()) == "Big & small\nOne two three 4\nYes."
    assert [b.text for b in page_text.blocks("<head><title>Big</title> Plain <b>text</b>")] == ["Plain text"]
    assert [b.text for b in page_text.blocks("<head><title>Big</title><b>Bold</b> text")] == ["Bold text"]


STORY = "<h1>The river rose again</h1><p>On Monday the river rose by a metre and flooded the lower part of the town.</p><p>Nobody was hurt.</p>"
AROUND = ("<nav><a href='/'>Home</a> <a href='/n'>News</a></nav>", "<div class='sidebar-widget'><p>Buy our calendar with pictures of the town.</p></div>"
          "<section id='comments'><h2>Comments</h2><p>I saw it too, and it was the worst flood in many years, I think.</p></section><footer>All rights reserved.</footer>")


@pytest.mark.parametrize("start, end", [
    ("<form action='/'>", "</form>"), ("<div class='layout with-sidebar'>", "</div>"), ("<div id='content-sidebar-wrap'>", "</div>"),
    ("<article class='post no-comments'>", "</article>"), ("<article>", "</article>"), ("<div>", "</div>")])
@pytest.mark.parametrize("whole_page", [True, False])
def test_misleading_names(start, end, whole_page):
    """Made-up pages whose article stands in an element that is named like a side part."""
    page = f"{start}{AROUND[0]}{STORY}{AROUND[1]}{end}" if whole_page else f"{AROUND[0]}{start}{STORY}{end}{AROUND[1]}"
    headed = page.replace("<h1>", "<div class='entry-header'><h1>").replace("</h1>", "</h1></div>")
    want = "The river rose again\nOn Monday the river rose by a metre and flooded the lower part of the town.\nNobody was hurt."
    tree = page_text.train()
    assert page_text.main_text(f"<body>{page}</body>", tree) == page_text.main_text(headed, tree) == want


def test_tree_looks_at_neighbours():
    def asked(tree):
        return set() if isinstance(tree, bool) else {page_text.FEATURES[tree[0]]} | asked(tree[2]) | asked(tree[3])
    assert asked(page_text.train()) & {"words before", "link share before", "words after", "link share after"}


def test_tree_learns_its_table():
    tree = page_text.train()
    for page in page_text.PAGES:
        found = page_text.blocks(page)
        assert [page_text.decide(tree, r) for r in page_text.features(found)] == [b.marked for b in found]


def test_mixture_meets_targets_and_leaves_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.expr("pmod(xxhash64(doc_id), 4) = 0")
    mixed = mixing.mix(docs.join(labels.select("doc_id"), "doc_id"), labels.where(~held), {"clean": 1, "poor": 0, "toxic": 0}).cache()
    total = mixed.select(*[F.sum(F.col("n_tokens") * F.col("rate") * F.col("shares")[k]) for k in range(3)]).first()
    assert max(total[1:]) < 0.05 * total[0] and mixed.where("rate < 0").count() == 0
    kept = {(r.quality, r.toxic): r.kept for r in mixed.join(labels.where(held), "doc_id").groupBy("quality", "toxic").agg(
        F.avg((F.col("copies") > 0).cast("int")).alias("kept")).collect()}
    assert kept[1, 0] > 0.9 and kept[1, 1] < 0.5


def test_copies_meet_targets_with_labels_for_other_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    others = spark.range(10**7, 10**7 + 200_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    mixed = mixing.mix(docs, labels.select("doc_id", "quality", "toxic").union(others), {"clean": 0.7, "poor": 0.2, "toxic": 0.1}, keep=["doc_id"])
    total = mixed.select(*[F.sum(F.col("n_tokens") * F.col("copies") * F.col("shares")[k]) for k in range(3)]).first()
    assert [x / sum(total) for x in total] == pytest.approx([0.7, 0.2, 0.1], abs=0.01)


@pytest.mark.parametrize("toxic, length", [(40, 5), (4, 60)])
def test_rare_toxic_documents_go(spark, toxic, length):
    """Made-up texts; toxic ones have an odd word, and under 2 % of all tokens."""
    r = random.Random(toxic)
    text = lambda n: " ".join(r.choice(["the", "of", "tree", "river", "house", "road"]) for _ in range(n))
    docs = spark.createDataFrame([(i, text(length) + " nastyword" if i < toxic else text(60)) for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i < toxic)) for i in range(400)], "doc_id long, quality int, toxic int")
    copies = {x.doc_id: x.copies for x in mixing.mix(docs, labels, {"clean": 1, "poor": 0, "toxic": 0}).collect()}
    assert copies == {i: int(i >= toxic) for i in range(400)}


def test_mixture_without_labels_or_documents(spark, docs, empty):
    labels = spark.createDataFrame([(1, 1, None), (77, 1, 0)], "doc_id long, quality int, toxic int")
    assert {(r.rate, r.copies) for r in mixing.mix(docs, labels).collect()} == {(1.0, 1)}
    assert mixing.mix(empty, labels).count() == 0
    with pytest.raises(ValueError):
        mixing.mix(docs, labels, {"clean": 0, "poor": 1, "toxic": 0})
