"""Byte-level BPE encoding and decoding as a tree reduction.

A text is cut into pieces by the tokenizer's split pattern, and each piece is
encoded on its own. Encodings of byte strings form a monoid: the encoding of
``a + b`` can be computed from the encodings of ``a`` and ``b``, as only tokens
near the seam can change. So a piece is halved until a half is one token or a few bytes, and
neighbours are joined up the tree. A join encodes a window of tokens around the
seam again, and widens it until the outermost tokens of the window come out as
they were. Then nothing outside can change: a sequence of tokens is the
encoding of its bytes exactly when every two neighbours are the encoding of
theirs, since merges run in a fixed order of ranks. Decoding concatenates the
tokens' bytes up the tree.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labsheet.llm.batches import map_rows, with_column_of
from labsheet.sources.tables import read_table

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANKS_FILE = "byte_bpe_50k.tiktoken"
REMEMBERED = 300_000  # pieces whose encoding a Python worker remembers
REMEMBERED_BYTES = 64  # longest piece that is remembered
SHORT = 100  # bytes up to which a plain search for the next pair is faster
ENCODE_LEAF = 1024  # bytes that are encoded directly
DECODE_LEAF = 1024  # tokens that are decoded directly


class BytePairCodec:
    """Encodes and decodes with a table of token bytes and their merge ranks, which are the token ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.pieces = regex.compile(pattern).findall
        self.known: dict[str, tuple[int, ...]] = {}
        self.seams: dict[bytes, tuple[int, ...]] = {}

    def merge(self, data: bytes) -> tuple[int, ...]:
        """Encode a byte string directly: merge the neighbours of lowest rank, the first of equals, until none can merge."""
        if len(data) > SHORT:
            return self._merge_long(data)
        find, none = self.ranks.get, len(self.ranks)
        parts = [data[i:i + 1] for i in range(len(data))]
        pairs = [find(data[i:i + 2], none) for i in range(len(data) - 1)]
        while pairs and (best := min(pairs)) < none:
            at = pairs.index(best)
            parts[at] += parts.pop(at + 1)
            pairs.pop(at)
            if at < len(pairs):
                pairs[at] = find(parts[at] + parts[at + 1], none)
            if at:
                pairs[at - 1] = find(parts[at - 1] + parts[at], none)
        return tuple(map(self.ranks.__getitem__, parts))

    def _merge_long(self, data: bytes) -> tuple[int, ...]:
        """The same with a heap of pairs, whose work grows little faster than the string."""
        find, n = self.ranks.get, len(data)
        parts: list[bytes] = [data[i:i + 1] for i in range(n)]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pairs = [(rank, i, 2) for i in range(n - 1) if (rank := find(data[i:i + 2])) is not None]
        heapify(pairs)
        while pairs:
            _, at, size = heappop(pairs)
            right = after[at]
            if right == n or not parts[at] or len(parts[at]) + len(parts[right]) != size:
                continue  # one of the two has merged since
            parts[at], parts[right] = parts[at] + parts[right], b""
            after[at] = after[right]
            if after[at] < n:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < n:
                    both = parts[left] + parts[after[left]]
                    if (rank := find(both)) is not None:
                        heappush(pairs, (rank, left, len(both)))
        return tuple(self.ranks[p] for p in parts if p)

    def _window(self, data: bytes) -> tuple[int, ...]:
        found = self.seams.get(data)
        if found is None:
            found = self.merge(data)
            if len(data) <= REMEMBERED_BYTES:
                if len(self.seams) >= REMEMBERED:
                    self.seams.clear()
                self.seams[data] = found
        return found

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring byte strings, from their encodings."""
        i = j = 1
        tokens = self.tokens
        while True:
            i, j = min(i, len(left)), min(j, len(right))
            window = self._window(b"".join([tokens[t] for t in left[-i:]] + [tokens[t] for t in right[:j]]))
            left_stable = i == len(left) or window[0] == left[-i]
            right_stable = j == len(right) or window[-1] == right[j - 1]
            if left_stable and right_stable:
                return [*left[:-i], *window, *right[j:]]
            i, j = i if left_stable else 4 * i, j if right_stable else 4 * j

    def encode_piece(self, data: bytes) -> list[int]:
        """The encoding of one piece of the split pattern."""
        token = self.ranks.get(data)
        if token is not None:
            return [token]
        if len(data) <= ENCODE_LEAF:
            return list(self.merge(data))
        half = len(data) // 2
        return self.join(self.encode_piece(data[:half]), self.encode_piece(data[half:]))

    def encode(self, text: str) -> list[int]:
        known, out = self.known, []
        for piece in self.pieces(text):
            ids = known.get(piece)
            if ids is None:
                ids = tuple(self.encode_piece(piece.encode("utf-8")))
                if len(piece) <= REMEMBERED_BYTES:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[piece] = ids
            out += ids
        return out

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= DECODE_LEAF:
            return b"".join(map(self.tokens.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def read_ranks(data: bytes) -> dict[bytes, int]:
    """The rank table of a file with a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


@lru_cache(maxsize=2)
def _codec(data: bytes) -> BytePairCodec:
    return BytePairCodec(read_ranks(data))


def codec_source(spark: SparkSession, ranks_file: str | None = None) -> Callable[[], BytePairCodec]:
    """Hand the rank file, which the driver reads, to all tasks; each Python worker builds its tables once."""
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())  # a vocabulary of fixed size, under 1 MB
    return lambda: _codec(shared.value)


def encode_texts(docs: DataFrame, text: str = "text", into: str = "token_ids", ranks_file: str | None = None
                 ) -> DataFrame:
    """Add the token ids of each text, in place of a column of that name.

    A null or empty text has none; very long texts are encoded whole. Rows are independent.
    """
    codec = codec_source(docs.sparkSession, ranks_file)

    def start() -> Callable[[str | None], list[int]]:
        own = codec()
        return lambda value: own.encode(value) if value else []

    return with_column_of(docs, text, into, "array<int>", start)


def decode_ids(docs: DataFrame, ids: str = "token_ids", into: str = "decoded", ranks_file: str | None = None
               ) -> DataFrame:
    """Add the bytes that the token ids stand for. Null ids give no bytes."""
    codec = codec_source(docs.sparkSession, ranks_file)

    def start() -> Callable[[list[int] | None], bytes]:
        own = codec()
        return lambda value: own.decode(value or [])

    return with_column_of(docs, ids, into, "binary", start)


def token_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode every text, and give the number of tokens and digests of the ids and the decoded bytes."""
    codec = codec_source(docs.sparkSession)

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        own = codec()
        for doc_id, text in rows:
            ids = own.encode(text) if text else []
            yield doc_id, ids, own.decode(ids)

    # Both steps in one Python worker, which holds one set of tables, and with output batches of bounded size.
    coded = map_rows(docs.select("doc_id", "text"), work, "doc_id long, token_ids array<int>, decoded binary",
                     lambda row: 8 * len(row[1]) + len(row[2]))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(read_table(spark, folder, "documents"))
