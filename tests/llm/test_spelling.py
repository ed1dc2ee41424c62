"""Spelling variants against a plain comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from tsumiki.llm import spelling


def _one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def _plain(counts, least_length=7, least_count=2, factor=10):
    words = {w: n for w, n in counts.items() if w and len(w) >= least_length and n >= least_count}
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    forms = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    forms = {w: v for w, v in forms.items() if words[v] >= factor * words[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    return {w: (forms.get(w), root(w), n, len(near[w]), words.get(forms.get(w))) for w, n in words.items()}


def _found(df):
    rows = df.collect()
    out = {r["word"]: tuple(r[c] for c in ("form", "root", "n", "n_near", "form_n")) for r in rows}
    assert len(out) == len(rows)
    return out


def _made_up_counts(seed):
    """Made-up words: a few stems, and edits of edits of them, with counts that tie and chain."""
    r = random.Random(seed)
    letters = "aeinstéüÿ"
    words = {"".join(r.choice(letters) for _ in range(r.randint(7, 10))) for _ in range(40)}
    for _ in range(3):
        for w in list(words):
            at = r.randrange(len(w))
            words |= {w[:at] + w[at + 1:], w[:at] + r.choice(letters) + w[at:], w[:at] + r.choice(letters) + w[at + 1:]}
    return {w: r.choice([1, 2, 3, 20, 30, 200, 2000, 20000]) for w in sorted(words)}


@pytest.mark.parametrize("block_letters", [spelling.BLOCK_LETTERS, 60])
def test_variants_match_all_pairs(spark, monkeypatch, block_letters):
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", block_letters)  # also with blocks cut into strips
    counts = _made_up_counts(3) | {"x" * 5000: 9, "x" * 4999: 90, "abababab": 5, "babababa": 5}
    df = spark.createDataFrame([*counts.items(), (None, 7), ("nothing", None)], "word string, n long").repartition(5)
    found = _found(spelling.spelling_variants(df))
    assert found == _plain(counts)
    assert sum(f[0] is not None and f[0] != f[1] for f in found.values()) > 5  # chains of forms are there


def test_words_of_whole_texts(spark, root, corpus, make_docs):
    docs = corpus.unionByName(make_docs([(-1, None), (-2, ""), (-3, "Ärger ÄRGER straße×2 O'Neill " * 9000), (-3, "twice twice")]))
    counted = {r["word"]: r["n"] for r in spelling.count_words(docs).collect()}
    expected = Counter()
    for r in docs.collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")
        expected.update(re.findall("[A-Za-zÀ-ÿ]+", lower))
    assert counted == expected


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    assert _found(spelling.spelling_variants(spark.createDataFrame([("lonesome", 2)], "word string, n long"))) == {
        "lonesome": (None, "lonesome", 2, 0, None)}
