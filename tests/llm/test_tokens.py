"""Byte-level BPE and token counts against the public tokenizer library."""

import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from tsumiki.llm import bpe, lengths
from tsumiki.llm.letters import SplitPattern

ODD = [None, "", " ", "\n\n  x", "it's 12,5 kg!!", "naïve café 日本語 🎉", "a" * 5000, " " * 300, "<|endoftext|>", "x\x00y\x1c z"]


@pytest.fixture(scope="module")
def vocabulary(ranks_path):
    with open(ranks_path, "rb") as file:
        return bpe.Vocabulary(file.read())


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ids, special_tokens={})


def test_tokens_match_the_library_and_decode(make_docs, corpus, library, ranks_path):
    docs = corpus.unionByName(make_docs([(-i, t) for i, t in enumerate(ODD, 1)])).withColumn("tokens", F.lit("clash"))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    out = bpe.decode(bpe.encode(docs, ranks_path), ranks_path)
    assert out.columns == ["doc_id", "lang", "source", "n_chars", "tokens", "data"]
    for r in out.collect():
        assert r["tokens"] == library.encode_ordinary(texts[r["doc_id"]])
        assert bytes(r["data"]) == texts[r["doc_id"]].encode()


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}"])
def test_letters_and_numbers_are_those_of_the_library(kind):
    # an encoding of single bytes that keeps the matches only
    library = tiktoken.Encoding("test", pat_str=kind, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    characters = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    assert "".join(SplitPattern(kind)(characters)).encode() == bytes(library.encode_ordinary(characters))


def test_any_bytes_edits_and_appends(vocabulary, library):
    r = random.Random(1)
    for _ in range(400):
        data = bytes(r.choice(b"aehnrst =-") for _ in range(r.randint(0, 80)))
        table = bpe.PrefixEncoding(vocabulary, data)
        start = r.randint(0, len(data))
        stop, new = r.randint(start, len(data)), bytes(r.choice(b"aenst ") for _ in range(r.randint(0, 9)))
        table.replace(start, stop, new)
        table.append(b"thing")
        data = data[:start] + new + data[stop:] + b"thing"
        for end in (len(data), len(data) // 2):
            whole = library.encode_single_token(data[:end]) if data[:end] in vocabulary.ids else None
            expected = [whole] if whole is not None else bpe.PrefixEncoding(vocabulary, data[:end]).tokens() if end else []
            assert table.tokens(end) == expected
        assert b"".join(vocabulary.tokens[t] for t in table.tokens()) == data


def test_an_edit_computes_few_prefixes(vocabulary):
    table = bpe.PrefixEncoding(vocabulary, b"the rest of the text stays as it is " * 200)
    assert table.replace(40, 43, b"new") < 200


def test_limits_match_counted_lengths(make_docs, corpus, library, ranks_path):
    docs = corpus.unionByName(make_docs([(-i, t) for i, t in enumerate(ODD, 1)]))
    counted = [len(library.encode_ordinary(r["text"] or "")) for r in docs.collect()]
    limits = lengths.context_limits(lengths.length_histogram(docs, ranks_path)).cache()
    for r in limits.collect():
        n = r["length"]
        assert (r["n_docs"], r["docs_longer"]) == (counted.count(n), sum(c > n for c in counted))
        assert (r["tokens_longer"], r["tokens_kept"]) == (sum(c for c in counted if c > n), sum(min(c, n) for c in counted))
    for limit in (0, 1, 777, 10**6):
        assert lengths.at_limit(limits, limit).first()["tokens_kept"] == sum(min(c, limit) for c in counted)
    assert lengths.quantile(limits, 0.5).first()["length"] == sorted(counted)[(len(counted) + 1) // 2 - 1]


def test_a_million_blanks_are_counted(make_docs, library, ranks_path):
    # runs of 9,000 are within the library's reach; in this vocabulary, every further blank is one more token
    short = len(library.encode_ordinary("a" + " " * 9000 + "b"))
    rows = lengths.length_histogram(make_docs([(1, "a" + " " * 1_000_000 + "b"), (2, "a" + " " * 9000 + "b")]), ranks_path).collect()
    assert sorted(r["length"] for r in rows) == [short, short + 991_000]


@pytest.mark.parametrize("blank", [" ", "\n", " \n\t"])
def test_long_blanks_count_as_in_the_library(library, ranks_path, blank):
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    text = "word" + blank * 12_000 + "word"
    assert lengths._long_blank(text) and lengths._count(text, ranks) == len(library.encode_ordinary(text))


def test_no_documents(make_docs, ranks_path):
    none = make_docs([])
    assert bpe.encode(none, ranks_path).count() == 0
    limits = lengths.context_limits(lengths.length_histogram(none, ranks_path))
    assert limits.count() == 0 and lengths.at_limit(limits, 10).first()["tokens_kept"] == 0
