"""The word vocabulary and its lexicon against the public tokenizer library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tsumiki.llm import word_lexicon
from tsumiki.llm.queries import word_encoded_documents
from tsumiki.llm.word_lexicon import Lexicon, WordVocabulary

ODD = [None, "", "  \n", "It's we'LL 'S", "ΑΣ Σ İ", "naïve café 日本語 🎉", "a" * 5000, "x\x1c y\x1f",
       "<|endoftext|>x<|STARTOFTEXT|> <|endoftext|", "é Ɤ"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def vocabulary(path):
    with open(path, "rb") as file:
        return WordVocabulary(file.read())


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def _lexicon(scratch, ids_of):
    path = f"{scratch}/lexicon"
    with open(path, "wb") as file:
        file.write(Lexicon.compile(ids_of))
    return Lexicon(path)


def test_documents_match_the_library(make_docs, corpus, library, path):
    docs = corpus.unionByName(make_docs([(-i, t) for i, t in enumerate(ODD, 1)])).withColumn("tokens", F.lit("clash"))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    out = word_lexicon.decode(word_lexicon.encode(docs, path, words=2000), path)
    assert out.columns == ["doc_id", "lang", "source", "n_chars", "tokens", "decoded"]
    rows = out.collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r["tokens"] == library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert r["decoded"] == library.decode(r["tokens"], skip_special_tokens=False)


def test_every_character_is_cut_as_in_the_library(vocabulary, library):
    letters = word_lexicon._byte_letters()
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for at in range(0, len(characters), 100_000):
        text = "".join(f"a{c}b 1{c} {c}" for c in characters[at:at + 100_000])
        words = [w for chunk in vocabulary.chunks(text) for w in vocabulary.split(chunk)]
        expected = library.pre_tokenizer.pre_tokenize_str(library.normalizer.normalize_str(text))
        assert ["".join(letters[b] for b in w.encode()) for w in words] == [w for w, _ in expected]


def test_short_and_long_merges_agree(vocabulary, library):
    r = random.Random(2)
    for n in [*range(1, 60), 3000]:
        word = "".join(r.choice("aaehinst") for _ in range(n))
        assert vocabulary.merge(word) == library.encode(word, add_special_tokens=False).ids


def test_lexicon_shares_states_and_knows_its_words_only(scratch):
    words = [a + b for a in (b"", b"re", b"un", b"over") for b in (b"act", b"acted", b"acting", b"tie", b"tied")]
    lexicon = _lexicon(scratch, {w: [i, 7] for i, w in enumerate(words)})
    assert [np.frombuffer(ids, np.int32).tolist() for ids in lexicon.find(words)] == [[i, 7] for i in range(len(words))]
    assert lexicon.find([b"", b"un", b"acti", b"actings", b"x" * 999]) == [b""] * 5
    # the endings after "act" and "tie" are there once for all beginnings
    assert len(lexicon._final) < 25


def test_no_documents_and_repeated_rows(make_docs, path):
    assert word_lexicon.encode(make_docs([]), path).count() == 0
    twice = word_lexicon.encode(make_docs([(None, "same words"), (None, "same words")]), path).collect()
    assert len(twice) == 2 and twice[0] == twice[1] and len(twice[0]["tokens"]) == 2


def test_query_digests(spark, root):
    row = word_encoded_documents(spark, root).first()
    assert row["n_tokens"] >= 0 and len(row["ids_sha256"]) == len(row["decoded_sha256"]) == 64


def test_names_of_tokens_are_joined_in_small_steps(path, vocabulary, monkeypatch):
    monkeypatch.setattr(word_lexicon, "JOINED_ROWS", 2)
    rows = [[1, 2, 3], None, [], [7], [48_000, 5]]
    with open(path, "rb") as file:
        names = word_lexicon._names(file.read())
    expected = [" ".join(vocabulary.names[i] for i in ids or []) for ids in rows]
    assert word_lexicon._joined(pa.array([[9], *rows], pa.list_(pa.int32())).slice(1), names).to_pylist() == expected
    for wrong in ([None], [-1], [len(names)]):
        with pytest.raises((ValueError, IndexError)):
            word_lexicon._joined(pa.array([wrong], pa.list_(pa.int32())), names)
