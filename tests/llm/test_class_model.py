"""Classes of words outside the core, and text scores against a plain version, on texts made up here."""

import collections
import math

import numpy as np
from pyspark.sql import functions as F

from tsumiki.llm import class_model
from tsumiki.llm.words import words

KINDS = [[f"{kind}{k}{'xyzuvw'[k % 6]}" for k in range(30)] for kind in ("art", "noun", "verb")]


def sentences(count):
    """Texts in which words of three kinds follow each other in turn; endings say nothing about the kind."""
    r = np.random.default_rng(3)
    return [" ".join(KINDS[i % 3][r.integers(0, 30)] for i in range(30)) for _ in range(count)]


def keys(texts):
    import pyarrow as pa
    return [words(pa.array([t])).key.view(np.int64).tolist() for t in texts]


def test_words_outside_the_core_are_clustered_by_their_neighbours(make_docs):
    training = make_docs(list(enumerate(sentences(400)))).select("text")
    _, vocabulary = class_model.fit(training, class_model.word_counts(training).checkpoint(), core_words=12)
    of = {r["word"]: r["class"] for r in vocabulary.collect()}
    classes = [{of[k] for k in keys([" ".join(kind)])[0]} for kind in KINDS]
    assert not (classes[0] & classes[1] or classes[1] & classes[2] or classes[0] & classes[2])


def test_scores_match_a_plain_version(make_docs):
    texts = [*sentences(60), "once only words", "", None, "art0x " * 5000]
    docs = make_docs(list(enumerate(texts)))
    held = F.col("doc_id") % 4 == 1
    training = docs.where(~held).select("text")
    model, vocabulary = class_model.fit(training, class_model.word_counts(training).checkpoint())
    known = {r["word"]: (r["n"], r["class"]) for r in vocabulary.collect()}
    end = int(class_model.END.view(np.int64))
    lines = [[*k, end] for k in keys([t or "" for t in texts])]
    follows, size, kinds = collections.Counter(), collections.Counter(), collections.Counter()
    for n, of in known.values():
        size[of] += n
        kinds[of] += 1
    for i, line in enumerate(lines):
        if i % 4 != 1:
            follows.update((known[a][1], known[b][1]) for a, b in zip([end, *line], line))
    prior, extra, classes = model.prior, class_model.TRANSITION_PRIOR, class_model.CLASSES
    before = collections.Counter()
    for (a, _), n in follows.items():
        before[a] += n
    compared = 0
    for r in class_model.score_texts(docs, held).collect():
        line = lines[r["doc_id"]]
        if all(w in known for w in line):
            compared += 1
            of = [known[w][1] for w in [end, *line]]
            plain = sum(math.log10((follows[a, b] + extra) / (before[a] + classes * extra) * (known[w][0] + prior) / (size[b] + prior * (kinds[b] + 1)))
                        for a, b, w in zip(of, of[1:], line))
            assert math.isclose(r["score"], plain, rel_tol=1e-9)
    assert compared > 50


def test_words_count_once_however_they_are_written(make_docs):
    # made-up texts, in which capitals change the last letters of words
    texts = ["the cat sat", "THE CAT SAT", "The caT saT", "tHE cAt", None, "DOG", "dog", "a unseen"]
    docs = make_docs(list(enumerate(texts))).repartition(8, "doc_id")  # words of several batches meet
    lines = [[*(t or "").lower().split(), "\n"] for t in texts]
    counts = collections.Counter(w for line in lines[:7] for w in line)
    total, distinct = sum(counts.values()), len(counts)
    rows = class_model.score_texts(docs, F.col("doc_id") == 7).collect()
    assert len(rows) == len(texts)
    for r in rows:
        line = lines[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(line), sum(w in counts for w in line), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in line), rel_tol=1e-9)
