"""Token counts without token ids.

Each piece of text is merged with a heap of adjacent pairs over a linked list
of symbols: the pair of lowest rank (the leftmost of equals) is popped and
merged until no known pair is left. The count is the number of bytes less the
number of merges, so no ids are ever put together.
"""

from __future__ import annotations

import functools
import heapq
import json

import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame

from noticeflow.llm.batches import map_texts, share_file
from noticeflow.llm.pretokens import SPLIT, PieceCache

_POSITION_BITS = 32


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary:
    printable Latin-1 bytes stand for themselves, the rest for the letters from
    U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


class TokenCounter:
    """Counts tokens as the tokenizer file says (byte-level BPE, JSON)."""

    def __init__(self, tokenizer_json: bytes):
        spec = json.loads(tokenizer_json)
        ids = spec["model"]["vocab"]
        # One whole number for a pair of symbols -> (rank, merged symbol).
        self._merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self._merges[ids[left] << 20 | ids[right]] = (rank, ids[left + right])
        letters = byte_letters()
        self._byte_ids = [ids[letters[b]] for b in range(256)]
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self._special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self._split = regex.compile(SPLIT)
        self._word_counts: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Tokens of one match of the split pattern."""
        symbols = [self._byte_ids[b] for b in word.encode()]
        size = len(symbols)
        if size < 2:
            return size
        merges, tokens = self._merges, size
        after = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        heap = []
        for i in range(size - 1):
            found = merges.get(symbols[i] << 20 | symbols[i + 1])
            if found:
                heap.append(found[0] << _POSITION_BITS | i)
        heapq.heapify(heap)
        while heap:
            top = heapq.heappop(heap)
            i = top & ((1 << _POSITION_BITS) - 1)
            j = after[i]
            if symbols[i] < 0 or j >= size:
                continue
            found = merges.get(symbols[i] << 20 | symbols[j])
            if not found or found[0] != top >> _POSITION_BITS:
                continue  # one side has been merged meanwhile
            symbols[i], symbols[j] = found[1], -1
            tokens -= 1
            k = after[i] = after[j]
            if k < size:
                before[k] = i
                found = merges.get(symbols[i] << 20 | symbols[k])
                if found:
                    heapq.heappush(heap, found[0] << _POSITION_BITS | i)
            h = before[i]
            if h >= 0:
                found = merges.get(symbols[h] << 20 | symbols[i])
                if found:
                    heapq.heappush(heap, found[0] << _POSITION_BITS | h)
        return tokens

    def count(self, text: str) -> int:
        """Tokens of any text; each special string in it is one token."""
        if self._special and self._special.search(text):
            plain = self._special.split(text)
            return len(plain) - 1 + sum(map(self.count, plain))
        total, known = 0, self._word_counts
        for word in self._split.findall(text):
            n = known.get(word)
            if n is None:
                n = self.count_word(word)
                if len(word) <= PieceCache.KEEP_CHARS:
                    if len(known) > 500_000:
                        known.clear()
                    known[word] = n
            total += n
        return total


@functools.lru_cache(maxsize=2)
def _counter(tokenizer_json: bytes) -> PieceCache[int]:
    counter = TokenCounter(tokenizer_json)
    return PieceCache(lambda parts: map(counter.count, parts))


def count_tokens(docs: DataFrame, tokenizer_json: str, *, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """docs -> id, n_bytes, n_tokens, over_limit (n_tokens > limit).

    tokenizer_json is the path of a byte-level BPE tokenizer file, read on the
    driver and shared with the executors. One row per row of docs, repeated
    rows and null ids included. A null or empty text has no bytes and no
    tokens. Other columns of docs are left out.
    """
    shared = share_file(docs.sparkSession, tokenizer_json)

    def start():
        cache = _counter(shared.value)

        def work(texts: list[str | None]) -> list[pa.Array]:
            counts = pa.array([sum(values) for values in cache.values(texts)], pa.int64())
            return [pa.array([len(t.encode()) if t else 0 for t in texts], pa.int64()), counts,
                    pa.compute.greater(counts, limit)]

        return work

    return map_texts(docs, id_col, text_col, "n_bytes long, n_tokens long, over_limit boolean", start)
