"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

For a byte string and a BPE vocabulary, the encoding of every prefix ends in
exactly one token, and dropping that token leaves the encoding of a shorter
prefix. So one token per prefix holds the encodings of all prefixes. A token t
that ends at a prefix is the right one if the encoding before it ends in a
token that may stand before t, that is, if merging the two tokens' bytes from
scratch gives back these two tokens.

The table makes two things exact and cheap: appending bytes costs only the new
prefixes, and after an edit in the middle only the prefixes from there on are
computed, until they agree with the old table again.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsumiki.llm.letters import SplitPattern
from tsumiki.llm.words import small_batches

#: How the public GPT-2 style rank files cut text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces of text whose tokens, and token pairs whose fit, a worker keeps: some 100 MB.
KEPT_PIECES, KEPT_PIECE_CHARS, KEPT_PAIRS = 200_000, 64, 300_000


def default_ranks(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """The path of a rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def parse_ranks(rank_lines: bytes) -> dict[bytes, int]:
    """Ids by token bytes, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}


class Vocabulary:
    """The tokens of a rank file: bytes of each id, id of each byte string, and which pairs may stand together."""

    def __init__(self, rank_lines: bytes):
        self.ids = parse_ranks(rank_lines)
        self.tokens = {rank: token for token, rank in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self._halves = {rank: self._last_merge(token) for token, rank in self.ids.items() if len(token) > 1}
        self.known_pairs: dict[int, bool] = {}

    def _last_merge(self, token: bytes) -> tuple[int, int]:
        """The two tokens whose merge forms ``token``: what merging with earlier ranks only leaves."""
        limit = self.ids[token]
        parts = [self.ids[token[i:i + 1]] for i in range(len(token))]
        while len(parts) > 2:
            merged = [self.ids.get(self.tokens[a] + self.tokens[b], limit) for a, b in zip(parts, parts[1:])]
            first = min(range(len(merged)), key=merged.__getitem__)
            if merged[first] >= limit:
                raise ValueError(f"token {limit} is not made of two earlier tokens")
            parts[first:first + 2] = [merged[first]]
        return parts[0], parts[1]

    def fits(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left``: no merge across their border comes before those that form them."""
        pair = left << 32 | right
        known = self.known_pairs.get(pair)
        if known is None:
            if len(self.known_pairs) >= KEPT_PAIRS:
                self.known_pairs.clear()
            known = self.known_pairs[pair] = self._border_holds(left, right)
        return known

    def _border_holds(self, left: int, right: int) -> bool:
        # undo merges at the border, latest first; at each moment, the tokens that touch there must not merge next.
        # A merge across the border wins a tie with one further right, but not with one further left.
        ends_left, ends_right = len(self.ids), len(self.ids)  # when the tokens now at the border are merged away
        while True:
            across = self.ids.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < ends_left and across <= ends_right:
                return False
            made_left = left if left in self._halves else -1
            made_right = right if right in self._halves else -1
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                ends_left, left = left, self._halves[left][1]
            else:
                ends_right, right = right, self._halves[right][0]


class PrefixEncoding:
    """The encoding of one piece of bytes and of all its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self._last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; the table so far stays as it is."""
        begin = len(self.data)
        self.data += data
        self._last += [-1] * len(data)
        self._fill(begin + 1, len(self.data) + 1)

    def become(self, data: bytes) -> None:
        """Hold ``data`` instead; the prefixes it shares with the old bytes stay as they are."""
        shared, most = 0, min(len(data), len(self.data))
        while shared < most and data[shared] == self.data[shared]:
            shared += 1
        self.data = data[:shared]
        del self._last[shared + 1:]
        self.append(data[shared:])

    def _fill(self, begin: int, stop: int) -> None:
        """Find the last token of the encoding of each prefix from ``begin`` to ``stop - 1`` bytes."""
        data, last, vocabulary = self.data, self._last, self.vocabulary
        id_of, fits, known, longest = vocabulary.ids.get, vocabulary.fits, vocabulary.known_pairs.get, vocabulary.longest
        for end in range(begin, stop):
            for start in range(end - longest if end > longest else 0, end):
                token = id_of(data[start:end])
                if token is None:
                    continue
                if start == 0:
                    break
                fit = known(last[start] << 32 | token)
                if fits(last[start], token) if fit is None else fit:
                    break
            last[end] = token

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Put ``data`` in place of the bytes from ``start`` to ``stop``; returns how many prefixes were computed."""
        rest, grown = self._last[stop + 1:], len(data) - (stop - start)
        self.data = self.data[:start] + data + self.data[stop:]
        del self._last[start + 1:]
        # once as many prefixes as the longest token has bytes agree, all later ones follow from them alone
        agreed = 0
        for end in range(start + 1, len(self.data) + 1):
            if agreed > self.vocabulary.longest:
                self._last.extend(rest[end - start - len(data) - 1:])
                return end - start - 1
            self._last.append(-1)
            self._fill(end, end + 1)
            old = end - grown - stop - 1
            agreed = agreed + 1 if old >= 0 and rest[old] == self._last[end] else 0
        return len(self.data) - start

    def tokens(self, length: int | None = None) -> list[int]:
        """The encoding of the first ``length`` bytes, or of all."""
        end, out = len(self.data) if length is None else length, []
        while end:
            out.append(self._last[end])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class TextEncoder:
    """Encodes texts piece by piece; tokens of short pieces are kept for later texts."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self.vocabulary, self._split, self._kept = vocabulary, SplitPattern(pattern), {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        pieces = [self._split(text) for text in texts]
        if len(self._kept) > KEPT_PIECES:
            self._kept.clear()
        self._learn(set().union(*pieces).difference(self._kept))
        tokens = [np.frombuffer(b"".join(map(self._kept.__getitem__, p)), np.int32) for p in pieces]
        for piece in self._long:
            del self._kept[piece]
        return tokens

    def forget(self) -> None:
        """Free what was kept, for a worker that may idle or do other work next."""
        self._kept.clear()
        self.vocabulary.known_pairs.clear()

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces in byte order, in which neighbours share most of their prefixes."""
        table, self._long = PrefixEncoding(self.vocabulary), []
        for data in sorted(map(str.encode, pieces)):
            table.become(data)
            piece = data.decode()
            self._kept[piece] = array("i", table.tokens()).tobytes()
            if len(piece) > KEPT_PIECE_CHARS:
                self._long.append(piece)


@lru_cache(maxsize=2)
def _encoder(ranks: bytes, pattern: str) -> TextEncoder:
    """An encoder that a Python worker keeps between tasks."""
    return TextEncoder(Vocabulary(ranks), pattern)


@lru_cache(maxsize=2)
def _byte_strings(ranks: bytes) -> np.ndarray:
    """The bytes of every token, by id."""
    ids = parse_ranks(ranks)
    out = np.empty(max(ids.values()) + 1, object)
    for token, rank in ids.items():
        out[rank] = token
    return out


def encode(docs: DataFrame, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN, text: str = "text",
           tokens: str = "tokens") -> DataFrame:
    """``docs`` with the column ``tokens`` (array<int>) in place of ``text``.

    Each match of ``pattern`` is encoded on its own, without special tokens. A
    null text reads as empty and gives an empty array. All other columns are
    kept; a column that has the name ``tokens`` already is replaced. The rank
    file (under 1 MB) is read once and sent to the executors.
    """
    ranks = read_ranks(docs.sparkSession, ranks_path or default_ranks())
    return with_tokens(docs, text, tokens, lambda: _encoder(ranks.value, pattern))


def with_tokens(docs: DataFrame, text: str, tokens: str, encoder: Callable) -> DataFrame:
    """``docs`` with ``tokens`` in place of ``text``, as the encoder that a task gets from ``encoder`` gives them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, tokens)]
    packed = docs.select(F.struct(*others, F.lit(0).alias("_")).alias("row"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder()
        for batch in small_batches(batches, most=3 << 20):
            encoded = own.encode([t or "" for t in batch.column("text").to_pylist()])
            ends = np.cumsum([0, *map(len, encoded)])
            values = pa.array(np.concatenate(encoded), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["row", "tokens"])
        own.forget()

    schema = packed.select("row", F.array().cast("array<int>").alias("tokens")).schema
    return packed.mapInArrow(run, schema).select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in (text, tokens)],
                                                 F.col("tokens").alias(tokens))


def decode(encoded: DataFrame, ranks_path: str | None = None, tokens: str = "tokens", data: str = "data") -> DataFrame:
    """``encoded`` with the bytes of its tokens as the binary column ``data``, added or replaced.

    An empty or null array gives empty bytes, a null or unknown token an error.
    """
    ranks = read_ranks(encoded.sparkSession, ranks_path or default_ranks())

    @F.pandas_udf("binary")
    def join(column):
        byte_strings = _byte_strings(ranks.value)
        return column.map(lambda ids: b"".join(byte_strings[ids].tolist()) if ids is not None else b"")

    return encoded.withColumn(data, join(F.col(tokens)))


def read_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The rank file's bytes (under 1 MB), sent to the executors."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())
