"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

from tsumiki.llm import near_duplicates as N

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    found = WORD.findall((text or "").lower())
    return {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def components(rows, size):
    sets = [(i, shingles(t, size)) for i, t in rows]
    parent = {i: i for i, _ in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((find(i), find(j)))
                parent[high] = low
    return {i: (len(s), find(i)) for i, s in sets}


def invented(seed=3):
    """Made-up texts: groups of edited copies of random ones, plus odd rows."""
    r = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(300)]
    rows = []
    for _ in range(12):
        base = r.choices(vocabulary, k=r.randint(5, 120))
        for _ in range(r.randint(1, 12)):
            rows.append([r.choice(vocabulary) if r.random() < r.choice([0, 0.03, 0.1]) else w for w in base])
    texts = [" ".join(x) for x in rows] + [None, "", " \n", "one", "ONE", "two words", "x" * 20000, "long " * 30000]
    return list(enumerate(texts, 5))


def test_groups_match_all_pairs(make_docs):
    rows = invented()
    for size in (2, 5):
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in N.near_duplicates(make_docs(rows), size).collect()}
        assert got == components(rows, size)


def test_families_over_one_block_lose_no_link(make_docs, monkeypatch):
    monkeypatch.setattr(N, "BLOCK_SETS", 3)
    rows = invented(8)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in N.near_duplicates(make_docs(rows), 2).collect()}
    assert got == components(rows, 2)


def test_texts_of_one_template_are_compared_in_bounded_groups(make_docs, monkeypatch):
    r = random.Random(4)
    shared = [f"s{k}" for k in range(150)]
    rows = [(i, " ".join(shared + [f"w{r.randrange(5000)}" for _ in range(50)])) for i in range(300)]
    rows += [(i + 1000, f"{text} more") for i, text in rows[:20]]
    groups, links = [], N._links

    def measured(blocks, percent):
        groups.append(max((n for n, in blocks.agg(N.F.count(N.F.lit(1))).select("count(1)").collect()), default=0))
        return links(blocks, percent)

    monkeypatch.setattr(N, "BLOCK_SETS", 20)
    monkeypatch.setattr(N, "_links", measured)
    for short_list in (64, 10_000, 0):  # most links by rare shingles, all of them, none
        monkeypatch.setattr(N, "SHORT_LIST", short_list)
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in N.near_duplicates(make_docs(rows), 2).collect()}
        assert got == components(rows, 2)
    assert len(groups) == 6 and max(groups) < 100


def test_missing_ids_repeats_and_no_rows(make_docs):
    text = "a text that two rows without and one row with an id share"
    out = N.near_duplicates(make_docs([(None, text), (None, text), (4, text), (9, "b"), (9, "b")])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in out) == [
        (0, 4, False), (0, 4, False), (4, 4, True), (9, 9, True), (9, 9, True)]
    assert N.near_duplicates(make_docs([])).count() == 0
