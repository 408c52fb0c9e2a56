"""Decontamination, token alignment and conversation repair against plain
counterparts. Texts, benchmark items and conversations are made up for the tests."""

import os
import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from noticeflow.llm import conversation_repair, decontamination, token_alignment

R = random.Random(3)


def words(n, k=12):
    return [f"{R.choice('abc')}{R.randrange(k)}" for _ in range(n)]


def plain_hits(text, items, length=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found, hit, ids = split(text), set(), set()
    for item, t in items:
        w = split(t)
        k = min(length, len(w))
        for window in {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if w else ():
            for i in range(len(found) - k + 1):
                if tuple(found[i:i + k]) == window:
                    hit |= {*range(i, i + k)}
                    ids.add(str(item))
    return len(found), len(hit), sorted(ids)


@pytest.mark.parametrize("block_bytes, piece", [(1 << 20, 10_000), (300, 7)])
def test_decontamination_equals_plain_search(spark, monkeypatch, block_bytes, piece):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "PIECE_WORDS", piece)
    items = [(i, " ".join(words(R.choice([1, 3, 9, 10, 11, 40]), 40))) for i in range(30)]
    items += [(30, None), (31, " .,! "), (3, items[3][1]), (32, "É so, É SO"), (5, items[7][1]), (33, "x " * 30)]
    docs = []
    for i in range(120):
        parts = words(R.randrange(80), 40)
        for _ in range(R.randrange(3)):
            source = (R.choice(items)[1] or "").split()
            start = R.randrange(len(source) + 1)
            parts[R.randrange(len(parts) + 1):0] = source[start:start + R.choice([5, 10, 30])]
        docs.append((i, R.choice([" ", ", ", "\n"]).join(parts).upper() if i % 5 == 0 else " ".join(parts)))
    docs += [(200, None), (201, ""), (None, items[2][1]), (0, docs[0][1]), (202, "x " * 50), (203, "q É-so  É!So r")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit(1) for c in ("id", "items", "runs", "n_words")})
    bench = spark.createDataFrame(items, "item_id long, text string").withColumn("words", F.lit("x"))
    found = decontamination.decontaminate(table, bench).collect()
    want = Counter(str((i, *plain_hits(t, items))) for i, t in docs)
    assert Counter(str((r.doc_id, r.n_words, r.n_hit, r["items"])) for r in found) == want
    for r in found:
        assert (r.cleaned is None) == (r.n_hit == 0)
        if r.n_hit:
            assert plain_hits(r.cleaned, [])[0] == r.n_words - r.n_hit
    assert next(r.cleaned for r in found if r.doc_id == 203) == "q  r"
    assert decontamination.decontaminate(table.limit(0), bench).count() == 0
    assert {r.n_hit for r in decontamination.decontaminate(table, bench.limit(0)).collect()} == {0}


def test_decontamination_by_coverage(spark):
    item, text = "one two three four five six", "see one two three four here"
    rows = [spark.createDataFrame([(1, t)], f"{c} long, text string") for c, t in (("item_id", item), ("doc_id", text))]
    find = lambda **limits: decontamination.decontaminate(rows[1], rows[0], **limits).first().cleaned
    assert find() is None and find(coverage=0.6) == "see  here" and find(length=4) == "see  here" and find(length=5) is None


FOLDER = os.environ.get("TOKENIZER_DIR", "")
JSON, MODEL = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [None, "", " ", "a", "Hello world, it's 2024!", "Hello  world\n\n x", "<|endoftext|> <s> <0x41> </s>", "漢字かな😀 é", "a▁b", "\x00 nul", "Grüße, Öl",
         "the tale " * 3_000, "x" * 5_000]


def test_alignment_equals_libraries(spark, monkeypatch):
    import sentencepiece
    from tokenizers import Tokenizer
    left = Tokenizer.from_file(JSON)
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    table = token_alignment.byte_level_bytes()
    names = {v: k for k, v in left.get_vocab().items()}

    def cut(text):
        a = left.encode(" " + text, add_special_tokens=False).ids if text else []
        b = right.encode(text) if text else []
        a_bytes = [bytes(table[c] for c in names[i]) for i in a]
        b_bytes = [bytes([int(p[3:-1], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, right.id_to_piece(i)) for i in b)]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            return [], [], [], ""
        groups, links, i, j, x, y = [], [], 0, 0, 0, 0
        ga, gb = [], []
        while i < len(a) or j < len(b):
            if x <= y and i < len(a):
                x, i = x + len(a_bytes[i]), i + 1
                ga.append(a[i - 1])
            else:
                y, j = y + len(b_bytes[j]), j + 1
                gb.append(b[j - 1])
            if x == y:
                groups.append(",".join(map(str, ga)) + "|" + ",".join(map(str, gb)))
                links.append((ga[-1], gb[-1]))
                ga, gb = [], []
        return a, b, links, ";".join(groups)

    docs = [*enumerate(TEXTS), (3, "a"), (None, TEXTS[4]), *((100 + k, TEXTS[4]) for k in range(5))]
    cuts = [cut(t) for _, t in docs]
    counts = Counter(link for c in cuts for link in c[2])
    best = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    want = [(i, len(a), len(b), len(links), groups, sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links))
            for (i, _), (a, b, links, groups) in zip(docs, cuts)]
    rows = spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("id", "key", "copies", "groups")})
    for frequent in (1_000, 1):
        monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
        found = token_alignment.align(rows, JSON, MODEL).select("doc_id", "n_a", "n_b", "n_links", "groups", "n_best", "count_sum").collect()
        assert sorted(map(str, (tuple(r) for r in found))) == sorted(map(str, want))
    assert token_alignment.align(rows.limit(0), JSON, MODEL).count() == 0


def plain_plan(codes):
    """All cheapest edits, by trying every one up to a cost."""
    best = (2 * len(codes), "D" * len(codes))
    todo = [(0, "", 0, "")]
    while todo:
        cost, audit, at, roles = todo.pop()
        if cost > best[0] or roles and not re.fullmatch("s?(ua)*u?", roles):
            continue
        if at == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit))
        todo += [(cost + 5, audit + "I", at, roles + r) for r in "ua"]
        if at < len(codes):
            todo.append((cost + 2, audit + "D", at + 1, roles))
            if codes[at] != "-":
                extra = 5 * codes[at].isupper()
                todo += [(cost + 1 + extra, audit + "R", at + 1, roles + r) for r in "ua"]
                todo.append((cost + extra, audit + "K", at + 1, roles + codes[at].lower()))
    return best


def test_plans_are_the_cheapest(monkeypatch):
    short = ["".join(c) for n in range(4) for c in product("suaoUA-", repeat=n)]
    long = ["".join(R.choices("suaoSUAO-", [2, 5, 5, 1, 1, 1, 1, 1, 1], k=R.randrange(4, 8))) for _ in range(60)]
    for codes in short + long:
        assert conversation_repair.repair_plan(codes) == plain_plan(codes), codes
    whole = {c: conversation_repair.repair_plan(c) for c in long}
    monkeypatch.setattr(conversation_repair, "STRETCH", 2)
    assert {c: conversation_repair.repair_plan(c) for c in long} == whole


def test_repair(spark):
    rows = [(1, 0, "system", "Hi."), (1, 1, "user", "What?"), (1, 3, "assistant", "That."), (1, 3, "assistant", "That."),
            (2, 0, "user", "Go"), (2, None, "user", "\t "), (3, None, None, None), (4, 5, "assistant", "Yes."), (4, 6, "user", "No."),
            (None, 1, "user", "A?"), (None, 2, "user", "B!"), (5, 1, "", "So.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({c: F.lit(1) for c in ("id", "fault", "seen")})
    found = {r.conv_id: r for r in conversation_repair.repair(table).collect()}
    values = lambda k: tuple(found[k][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    assert values(1) == (1, 0, 1, 0, 1, 2, "KKKD")
    assert values(2) == (0, 1, 0, 1, 1, 4, "DD")
    assert values(3) == (0, 1, 0, 0, 0, 2, "D") and values(5) == (0, 0, 0, 0, 0, 2, "D")
    assert values(4) == (0, 0, 0, 0, 0, 2, "RR") and values(None) == (0, 0, 0, 0, 1, 1, "KR")
    assert [tuple(m) for m in found[4].messages] == [("user", "Yes."), ("assistant", "No.")] and found[2].messages == []
    assert conversation_repair.repair(table.limit(0)).count() == 0
