"""BPE with word ends, by a lexicon of frequent words.

Most of a corpus consists of few different words. They are merged once and
compiled into a minimal acyclic transducer: an automaton in which words share
the states of equal beginnings and of equal endings. Its edges carry numbers
that add up to a word's place in the sorted lexicon, where its token ids are.
The automaton is one flat file. Spark copies it to every executor, whose
workers map it into memory and share its pages. Words that the lexicon lacks
are merged exactly, so that it changes the speed only, never a result.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
import uuid
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsumiki.llm.bpe import default_ranks, read_ranks, with_tokens
from tsumiki.llm.letters import SplitPattern
from tsumiki.llm.words import small_batches
from tsumiki.session import checkpoint_root

#: Words in the lexicon, and the characters of its longest: bounds what the driver compiles.
LEXICON_WORDS, LEXICON_WORD_CHARS = 1 << 17, 64
#: Different words that a task counts before it hands them on, and merged words that a worker keeps.
COUNTED_WORDS, KEPT_WORDS = 500_000, 200_000
#: Rows of tokens whose names are joined at a time.
JOINED_ROWS = 256
#: Up to this many bytes, a word is merged without a heap.
SHORT_WORD, NO_MERGE = 48, 1 << 62
#: Capitals (first, last) with the distance to their small letters, from Unicode 16 and 17.
LATER_CAPITALS = ((0x1C89, 0x1C89, 1), (0xA7CB, 0xA7CB, -42343), (0xA7CC, 0xA7CC, 1), (0xA7CE, 0xA7CE, 1), (0xA7D2, 0xA7D2, 1),
                  (0xA7D4, 0xA7D4, 1), (0xA7DA, 0xA7DA, 1), (0xA7DC, 0xA7DC, -42561), (0x10D50, 0x10D65, 32), (0x16EA0, 0x16EB8, 27))
# the small sigma never takes its final form here
_SMALL = {"Σ": "σ"} | {chr(c): chr(c + step) for first, last, step in LATER_CAPITALS for c in range(first, last + 1)}
_capital = regex.compile(f"[{''.join(_SMALL)}]")
#: Separators that Python counts as white space and the vocabulary does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


class WordVocabulary:
    """A tokenizer file with a BPE model whose last piece of a word carries an end mark."""

    def __init__(self, file: bytes):
        content = json.loads(file)
        model = content["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.specials = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.names = {i: token for token, i in (ids | self.specials).items()}
        self._inner = [ids[c] for c in _byte_letters()]
        self._last = [ids[c + end] for c in _byte_letters()]
        # merges by pair of ids, with their rank in front of the id they give
        self._merges = {(ids[a], ids[b]): rank << 32 | ids[a + b] for rank, (a, b) in enumerate(model["merges"])}
        self._cut_specials = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")").split
        self.split = SplitPattern(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

    def chunks(self, text: str) -> list[str | int]:
        """What white space parts in ``text``, normalised; special tokens in it as their ids."""
        if not any(s in text for s in self.specials):
            return _chunks(text)
        parts = self._cut_specials(text)
        return [c for part in parts for c in ([self.specials[part]] if part in self.specials else _chunks(part))]

    def merge(self, word: str) -> list[int]:
        """The token ids of one word: the pair of lowest rank merges first, the leftmost of equal ones."""
        data = word.encode()
        ids = [self._inner[b] for b in data[:-1]] + [self._last[data[-1]]]
        return self._merge_short(ids) if len(ids) <= SHORT_WORD else self._merge_long(ids)

    def _merge_short(self, ids: list[int]) -> list[int]:
        """Searches all pairs again for each merge, which is fastest for few."""
        rank_of = self._merges.get
        merges = [rank_of(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while merges and (best := min(merges)) != NO_MERGE:
            at = merges.index(best)
            ids[at:at + 2] = [best & 0xFFFFFFFF]
            del merges[at]
            if at:
                merges[at - 1] = rank_of((ids[at - 1], ids[at]), NO_MERGE)
            if at < len(merges):
                merges[at] = rank_of((ids[at], ids[at + 1]), NO_MERGE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Keeps the pairs in a heap, so that the time hardly grows faster than the word."""
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        found = [(merge, at) for at, pair in enumerate(zip(ids, ids[1:])) if (merge := self._merges.get(pair)) is not None]
        heapq.heapify(found)
        while found:
            merge, at = heapq.heappop(found)
            right = after[at]
            if right == len(ids) or self._merges.get((ids[at], ids[right])) != merge:
                continue  # one of the two has merged with another meanwhile
            ids[at], ids[right] = merge & 0xFFFFFFFF, -1
            after[at] = after[right]
            if after[at] < len(ids):
                before[after[at]] = at
                self._find(found, ids, at, after[at])
            if before[at] >= 0:
                self._find(found, ids, before[at], at)
        return [i for i in ids if i >= 0]

    def _find(self, found: list, ids: list[int], left: int, right: int) -> None:
        merge = self._merges.get((ids[left], ids[right]))
        if merge is not None:
            heapq.heappush(found, (merge, left))


def _chunks(text: str) -> list[str]:
    text = unicodedata.normalize("NFC", text)
    if not text.isascii():
        text = _capital.sub(lambda m: _SMALL[m[0]], text)
    text = text.lower()
    return regex.split(r"\s+", text.strip(" ")) if any(s in text for s in _SEPARATORS) else text.split()


class Lexicon:
    """Words in a minimal acyclic transducer, mapped from its file."""

    def __init__(self, path: str):
        flat = np.asarray(np.memmap(path, np.int32, mode="r"))
        parts = np.split(flat[6:], np.cumsum(flat[:5]))
        self._edge, self._target, self._skip, self._final, self._first, self._ids = parts
        self._root = flat[5]

    @staticmethod
    def compile(ids_of: dict[bytes, list[int]]) -> bytes:
        """The file of a lexicon of these words."""
        words = sorted(ids_of)
        states, root = _minimal_states(words)
        edge, target, skip, size = [], [], [], []
        for state, (final, edges) in enumerate(states):
            passed = int(final)
            for label, to in edges:
                edge.append(state << 8 | label), target.append(to), skip.append(passed)
                passed += size[to]
            size.append(passed)
        final = [final for final, _ in states]
        first = np.cumsum([0, *(len(ids_of[w]) for w in words)])
        parts = [edge, target, skip, final, first, [i for w in words for i in ids_of[w]]]
        return np.concatenate([[len(p) for p in parts[:5]], [root], *parts]).astype(np.int32).tobytes()

    def find(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as 32-bit integers, empty if the lexicon lacks it; all words step through it together."""
        length = np.fromiter(map(len, words), np.int64, len(words))
        data, start = np.frombuffer(b"".join(words), np.uint8), np.cumsum(length) - length
        state, place = np.full(len(words), self._root, np.int32), np.zeros(len(words), np.int64)
        live, depth = np.flatnonzero(length), 0
        while len(live) and len(self._edge):
            wanted = state[live] << 8 | data[start[live] + depth]
            at = np.minimum(np.searchsorted(self._edge, wanted), len(self._edge) - 1)
            known = self._edge[at] == wanted
            state[live[~known]] = -1
            live, at = live[known], at[known]
            place[live] += self._skip[at]
            state[live] = self._target[at]
            depth += 1
            live = live[length[live] > depth]
        found = (state >= 0) & (self._final[state] == 1)
        ids = memoryview(self._ids).cast("B")
        return [bytes(ids[a:b]) for a, b in zip((4 * self._first[place * found]).tolist(), (4 * self._first[place * found + found]).tolist())]


def _minimal_states(words: list[bytes]) -> tuple[list[tuple[bool, tuple]], int]:
    """The states (final, edges by label) of the smallest automaton of sorted words, targets first, and its root."""
    number: dict[tuple[bool, tuple], int] = {}
    path, previous = [[False, []]], b""

    def close(depth: int) -> None:
        """States beyond ``depth`` get no more words: give each its number, that of an equal one if there is any."""
        while len(path) > depth + 1:
            final, edges = path.pop()
            path[-1][1].append((previous[len(path) - 1], number.setdefault((final, tuple(edges)), len(number))))

    for word in words:
        shared = len(os.path.commonprefix([previous, word]))
        close(shared)
        path += [[False, []] for _ in word[shared:]]
        path[-1][0], previous = True, word
    close(0)
    root = number.setdefault((path[0][0], tuple(path[0][1])), len(number))
    return list(number), root


class LexiconEncoder:
    """Encodes texts by the lexicon, and by merging what it lacks."""

    def __init__(self, vocabulary: WordVocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon, self._merged = vocabulary, lexicon, {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        chunks = [self.vocabulary.chunks(text) for text in texts]
        ids = self._ids_of(set().union(*chunks))
        return [np.frombuffer(b"".join(map(ids.__getitem__, c)), np.int32) for c in chunks]

    def forget(self) -> None:
        self._merged.clear()

    def _ids_of(self, chunks: set[str | int]) -> dict[str | int, bytes]:
        ids = {c: array("i", [c]).tobytes() for c in chunks if isinstance(c, int)}
        chunks = chunks.difference(ids)
        cut = {c: self.vocabulary.split(c) for c in chunks if not c.isalpha()}  # letters alone are one word
        words = list(chunks.difference(cut).union(*cut.values()))
        ids |= {w: known or self._merge(w) for w, known in zip(words, self.lexicon.find([w.encode() for w in words]))}
        return ids | {c: b"".join(map(ids.__getitem__, w)) for c, w in cut.items()}

    def _merge(self, word: str) -> bytes:
        ids = self._merged.get(word)
        if ids is None:
            ids = array("i", self.vocabulary.merge(word)).tobytes()
            if len(word) <= LEXICON_WORD_CHARS:
                if len(self._merged) >= KEPT_WORDS:
                    self._merged.clear()
                self._merged[word] = ids
        return ids


@lru_cache(maxsize=2)
def _vocabulary(file: bytes) -> WordVocabulary:
    """A vocabulary that a Python worker keeps between tasks."""
    return WordVocabulary(file)


@lru_cache(maxsize=2)
def _encoder(file: bytes, lexicon: str) -> LexiconEncoder:
    return LexiconEncoder(_vocabulary(file), Lexicon(SparkFiles.get(lexicon)))


def count_words(docs: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """(word, n): how often the vocabulary's split pattern gives each word in all texts."""
    file = read_ranks(docs.sparkSession, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, seen = _vocabulary(file.value), Counter()
        for batch in small_batches(batches):
            chunks = Counter()
            for t in batch.column("text").to_pylist():
                chunks.update(vocabulary.chunks(t or ""))
            for chunk, n in chunks.items():
                for word in vocabulary.split(chunk) if isinstance(chunk, str) else ():
                    seen[word] += n
            if len(seen) >= COUNTED_WORDS:
                yield _counts(seen)
                seen.clear()
        yield _counts(seen)

    counted = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _counts(seen: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])


def build_lexicon(docs: DataFrame, vocabulary_path: str, text: str = "text", words: int = LEXICON_WORDS) -> str:
    """Compile the most frequent words of all texts and hand the file to the executors; returns its name there."""
    spark = docs.sparkSession
    frequent = (count_words(docs, vocabulary_path, text).where(F.length("word") <= LEXICON_WORD_CHARS)
                .orderBy(F.desc("n"), "word").limit(words).select("word").toArrow())
    with open(vocabulary_path, "rb") as file:
        vocabulary = WordVocabulary(file.read())
    name = f"lexicon-{uuid.uuid4()}"
    path = f"{checkpoint_root(spark)}/{name}"
    _write(spark, path, Lexicon.compile({w.encode(): vocabulary.merge(w) for w in frequent.column("word").to_pylist()}))
    spark.sparkContext.addFile(path)
    return name


def _write(spark: SparkSession, path: str, data: bytes) -> None:
    """Store a file of some MB in the folder that the cluster shares."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def encode(docs: DataFrame, vocabulary_path: str | None = None, text: str = "text", tokens: str = "tokens",
           words: int = LEXICON_WORDS) -> DataFrame:
    """``docs`` with the column ``tokens`` (array<int>) in place of ``text``.

    Text is normalised and cut as the tokenizer file says. Special tokens that
    stand in a text are kept as such; none are added. A null, empty or blank
    text gives an empty array. All other columns are kept; a column that has the
    name ``tokens`` already is replaced. ``words`` bounds the lexicon only.
    """
    path = vocabulary_path or default_ranks("word_bpe_49k.json")
    file, lexicon = read_ranks(docs.sparkSession, path), build_lexicon(docs, path, text, words)
    return with_tokens(docs, text, tokens, lambda: _encoder(file.value, lexicon))


def decode(encoded: DataFrame, vocabulary_path: str | None = None, tokens: str = "tokens", data: str = "decoded") -> DataFrame:
    """``encoded`` with the names of its tokens, parted by spaces, as the string column ``data``, added or replaced.

    That is what the tokenizer file, which names no decoder, decodes to: word
    ends stay visible. An empty or null array gives an empty text, a null or unknown token an error.
    """
    file = read_ranks(encoded.sparkSession, vocabulary_path or default_ranks("word_bpe_49k.json"))

    @F.arrow_udf("string")
    def join(column: pa.Array) -> pa.Array:
        return _joined(column, _names(file.value))

    return encoded.withColumn(data, join(F.col(tokens)))


@lru_cache(maxsize=2)
def _names(file: bytes) -> pa.Array:
    """The name of each token id; null for numbers between them that no token has."""
    content = json.loads(file)
    ids = content["model"]["vocab"] | {t["content"]: t["id"] for t in content["added_tokens"]}
    names = [None] * (max(ids.values()) + 1)
    for name, i in ids.items():
        names[i] = name
    return pa.array(names, pa.large_string())


def _joined(column: pa.Array, names: pa.Array) -> pa.Array:
    """The names of each row's tokens, parted by spaces. Rows are joined a few at a time, as names take far more memory than ids."""
    parts = []
    for at in range(0, len(column), JOINED_ROWS):
        rows = column.slice(at, JOINED_ROWS)
        lengths = pc.fill_null(pc.list_value_length(rows), 0).to_numpy()
        ids = rows.flatten()
        if ids.null_count:
            raise ValueError("a token is null")
        found = names.take(ids)
        if found.null_count or len(ids) and pc.min(ids).as_py() < 0:
            raise ValueError("a token is not in the vocabulary")
        offsets = pa.array(np.cumsum([0, *lengths]), pa.int32())
        parts.append(pc.binary_join(pa.ListArray.from_arrays(offsets, found), pa.scalar(" ", pa.large_string())).cast(pa.string()))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())
