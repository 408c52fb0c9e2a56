"""Byte-level BPE encoding with recursive SQL inside each task, and decoding.

The rank file becomes a merge table in an embedded DuckDB database: one row
for each way in which two tokens make up a third. Words are rows of
(word, position, token). Each step joins neighbouring tokens with the merge
table and contracts the leftmost pair of lowest rank in every word, until no
word has such a pair. Every distinct word of a batch is encoded once. Decoding
looks up the bytes of each id.
"""

from __future__ import annotations

import base64

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from noticeflow.llm.batches import map_texts, share_file
from noticeflow.llm.pretokens import SPLIT, PieceCache

WORDS_AT_ONCE = 10_000
LONG_WORD_BYTES = 1_000
TEXT_BYTES_AT_ONCE = 2 << 20
_KEEP_WORDS = 400_000

_MERGES = """
CREATE TABLE merges AS
WITH ranks AS (SELECT id, hex(token) AS token FROM given),
cut AS (
    SELECT id, left(token, k) AS a, substr(token, k + 1) AS b
    FROM (SELECT id, token, unnest(range(2, length(token), 2)) AS k FROM ranks))
SELECT a.id AS l, b.id AS r, cut.id AS rank
FROM cut JOIN ranks a ON a.token = cut.a JOIN ranks b ON b.token = cut.b
"""
# A word that is itself a token is that token; others start as single bytes.
_SYMBOLS = """
WITH whole AS (SELECT word, id FROM words JOIN given USING (token))
SELECT word, 0 AS pos, id FROM whole
UNION ALL
SELECT word, pos, id FROM bytes ANTI JOIN whole USING (word) WHERE id >= 0
"""
_ENCODE = f"""
WITH RECURSIVE steps(word, pos, id, step) AS (
    SELECT word, pos, id, 0 FROM ({_SYMBOLS})
    UNION ALL
    SELECT s.word, s.pos - (s.pos > best.pos)::INT, CASE WHEN s.pos = best.pos THEN best.rank ELSE s.id END, s.step + 1
    FROM steps s
    JOIN (SELECT a.word, min((rank::BIGINT << 32) | a.pos) AS pair, pair >> 32 AS rank, (pair & 4294967295)::INT AS pos
          FROM steps a JOIN steps b ON b.word = a.word AND b.pos = a.pos + 1
          JOIN merges ON l = a.id AND r = b.id GROUP BY a.word) best
    ON best.word = s.word AND s.pos <> best.pos + 1)
SELECT word, list(id ORDER BY pos) AS ids
FROM steps JOIN (SELECT word, max(step) AS step FROM steps GROUP BY word) USING (word, step)
GROUP BY word ORDER BY word
"""
# One step over the table `steps` of a single very long word. Where the pair of lowest rank
# occurs again further right, and not in an even place of a run such as `aaa`, it is
# contracted in the same step: merging it yields no pair of lower rank.
_LONG_STEP = """
WITH pairs AS (
    SELECT pos, id, lead(id) OVER (ORDER BY pos) AS next, row_number() OVER (ORDER BY pos) AS place FROM steps),
found AS (
    SELECT pos, place, rank FROM pairs JOIN merges ON l = id AND r = next QUALIFY rank = min(rank) OVER ()),
runs AS (SELECT *, place - row_number() OVER (ORDER BY place) AS run FROM found),
chosen AS (SELECT pos, rank FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY place) % 2 = 1)
SELECT s.pos, coalesce(m.rank, s.id) AS id
FROM (SELECT *, lag(pos) OVER (ORDER BY pos) AS before FROM steps) s
LEFT JOIN chosen m ON m.pos = s.pos
WHERE EXISTS (FROM found) AND (s.before IS NULL OR s.before NOT IN (SELECT pos FROM chosen))
"""


class SqlBpe:
    """An encoder and decoder for one rank file (lines of base64 token and rank)."""

    def __init__(self, rank_file: bytes):
        rows = [line.split() for line in rank_file.splitlines() if line]
        given = pa.table({"id": pa.array([int(r) for _, r in rows], pa.int32()),
                          "token": pa.array([base64.b64decode(t) for t, _ in rows], pa.binary())})
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self.db.register("file", given)
        self.db.execute("CREATE TABLE given AS FROM file")
        self.db.unregister("file")
        self.db.execute(_MERGES)
        # Bytes by id. The last place is empty, for ids without a token.
        self._tokens = np.full(max(given["id"].to_pylist(), default=-1) + 2, b"", object)
        for i, token in zip(given["id"].to_pylist(), given["token"].to_pylist()):
            self._tokens[i] = token
        single = {token: i for i, token in zip(given["id"].to_pylist(), given["token"].to_pylist()) if len(token) == 1}
        self._bytes = np.array([single.get(bytes([b]), -1) for b in range(256)], np.int32)
        self._split = regex.compile(SPLIT)
        self._known: dict[str, bytes] = {}

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each non-empty word, as little-endian 32-bit integers."""
        data = [w.encode() for w in words]
        out: list[bytes] = [b""] * len(words)
        short = [i for i, w in enumerate(data) if len(w) <= LONG_WORD_BYTES]
        for at in range(0, len(short), WORDS_AT_ONCE):
            some = short[at:at + WORDS_AT_ONCE]
            self._words([data[i] for i in some], some)
            found = self.db.sql(_ENCODE).to_arrow_table().combine_chunks()
            self._put(found["word"], found["ids"], out)
        for i, w in enumerate(data):
            if len(w) > LONG_WORD_BYTES:
                out[i] = self._encode_long(w)
        return out

    def _words(self, data: list[bytes], numbers: list[int]) -> None:
        words, sizes = np.asarray(numbers, np.int32), np.array([len(w) for w in data])
        self.db.register("words", pa.table({"word": words, "token": pa.array(data, pa.binary())}))
        self.db.register("bytes", pa.table({
            "word": np.repeat(words, sizes), "pos": (np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32),
            "id": self._bytes[np.frombuffer(b"".join(data), np.uint8)]}))

    @staticmethod
    def _put(words: pa.ChunkedArray, ids: pa.ChunkedArray, out: list[bytes]) -> None:
        for w, part in zip(words.chunks, ids.chunks, strict=True):
            values = part.values.to_numpy(zero_copy_only=False).astype("<i4").tobytes()
            ends = part.offsets.to_pylist()
            for word, a, b in zip(w.to_pylist(), ends, ends[1:]):
                out[word] = values[4 * a:4 * b]

    def _encode_long(self, word: bytes) -> bytes:
        """The same steps over a table that only holds the latest state, as a
        recursive query would keep every state of a very long word."""
        self._words([word], [0])
        self.db.execute(f"CREATE OR REPLACE TEMP TABLE steps AS SELECT pos, id FROM ({_SYMBOLS})")
        while True:
            self.db.execute(f"CREATE OR REPLACE TEMP TABLE later AS {_LONG_STEP}")
            if not self.db.execute("SELECT count(*) FROM later").fetchone()[0]:
                break
            self.db.execute("CREATE OR REPLACE TEMP TABLE steps AS FROM later")
        ids = self.db.execute("SELECT id FROM steps ORDER BY pos").fetchnumpy()["id"]
        self.db.execute("DROP TABLE steps")
        return np.asarray(ids, "<i4").tobytes()

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        known = self._known
        if len(known) > _KEEP_WORDS:
            known.clear()
        # Letters with at most a blank in front are one word.
        cut = [[p] if p.isascii() and p[p[:1] == " ":].isalpha() else self._split.findall(p) for p in pieces]
        new = list({w for words in cut for w in words if w not in known})
        known.update(zip(new, self.encode_words(new), strict=True))
        out = [b"".join([known[w] for w in words]) for words in cut]
        for w in new:
            if len(w) > PieceCache.KEEP_CHARS:
                del known[w]
        return out

    def decode(self, ids: pa.Array) -> list[bytes]:
        """The bytes of each list of ids; a null or empty list has none, nor has an id without a token."""
        places = ids.flatten().fill_null(-1).to_numpy()
        places = np.where((places < 0) | (places >= len(self._tokens)), len(self._tokens) - 1, places)
        ends = np.cumsum([0, *pa.compute.list_value_length(ids).fill_null(0).to_pylist()]).tolist()
        return [b"".join(self._tokens[places[a:b]]) for a, b in zip(ends, ends[1:])]


def _lists(parts: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(p) // 4 for p in parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), "<i4")))


def encode(docs: DataFrame, rank_file: str, *, id_col: str = "doc_id", text_col: str = "text",
           decoded: bool = False) -> DataFrame:
    """docs -> id, ids (array of token ids), and with decoded=True also the bytes that the ids decode to.

    rank_file is the path of a rank file, read on the driver. One row per row
    of docs, repeated rows included; a null or empty text has an empty list.
    Special tokens are not used: their strings are ordinary text. Other columns
    are left out.
    """
    shared = share_file(docs.sparkSession, rank_file)

    def start():
        # Made for each task: a Python worker that waits for its next one then holds no memory.
        bpe = SqlBpe(shared.value)
        cache = PieceCache(bpe.encode_pieces, limit=600_000)

        def work(texts: list[str | None]) -> list[pa.Array]:
            ids = _lists([b"".join(values) for values in cache.values(texts)])
            return [ids, pa.array(bpe.decode(ids), pa.binary())] if decoded else [ids]

        return work

    return map_texts(docs, id_col, text_col, "ids array<int>" + ", decoded binary" * decoded, start, TEXT_BYTES_AT_ONCE)


def decode(encoded: DataFrame, rank_file: str, *, ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """encoded with the bytes that its token ids stand for, as column `name`.

    A null or empty list gives no bytes. All other columns stay; one called
    `name` is replaced.
    """
    shared = share_file(encoded.sparkSession, rank_file)
    rows = encoded.drop(name)

    def run(batches):
        bpe = SqlBpe(shared.value)
        for batch in batches:
            texts = bpe.decode(batch.column(ids_col))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, name])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(run, f"{schema}, `{name}` binary")
