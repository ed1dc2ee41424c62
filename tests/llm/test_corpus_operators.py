"""Span removal, decontamination, sharding, rules, classifier, text scoring and WARC records on small made-up rows."""

import collections
import gzip
import glob
import math
import re

import numpy as np
from pyspark.sql import functions as F

from tsumiki.llm import class_model, decontamination, ring, warc
from tsumiki.llm.decontamination import contaminated, without_contaminated
from tsumiki.llm.quality_model import score_quality
from tsumiki.llm.quality_rules import binomial_tail, judge
from tsumiki.llm.sentence_spans import remove_repeated_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = "The quick fox runs over the wide green hill today. It stops near the old mill for a drink. Then it goes home again."


def test_repeated_passages_stay_once(make_docs):
    rows = [(1, f"An opening of its own. {PASSAGE} An end of its own."), (2, f"Another start! {PASSAGE}\nAnother end."),
            (3, f"{PASSAGE} Between both. {PASSAGE}"), (4, "Nothing here repeats. Not at all."), (5, None), (6, ""), (None, PASSAGE),
            (7, "Short. Line."), (8, "Short. Line.")]
    out = {r["doc_id"]: r for r in remove_repeated_spans(make_docs(rows)).collect()}
    texts = dict(rows)
    assert out[1]["text"] == texts[1] and out[4]["text"] == texts[4] and out[8]["text"] == texts[8]
    assert out[2]["text"] == "Another start! Another end." and out[2]["removed_sentences"] == 3
    assert out[3]["text"] == "Between both. " and out[None]["text"] == ""
    assert out[5]["text"] is None and out[6]["text"] == ""


def test_repeated_rows_and_no_rows_keep_their_text(make_docs):
    assert {r["text"] for r in remove_repeated_spans(make_docs([(1, PASSAGE), (1, PASSAGE)])).collect()} == {PASSAGE}
    assert remove_repeated_spans(make_docs([])).count() == 0


def test_items_with_changed_values_are_found(make_docs, spark):
    question = "If Anna buys 12 apples for 3 euros and gives Anna Smith 12 more, how many apples does the shop sell in 5 days?"
    changed = question.replace("12", "47").replace("Anna", "Peter").replace("3 euros", "9 dollars")
    mixed = "If Anna buys 12 apples for 3 euros and gives Tom Smith 90 more, how many apples does the shop sell in 5 days?"
    items = spark.createDataFrame([(1, question), (2, "too short"), (3, None)], "item_id long, text string")
    docs = make_docs([(1, f"Some text, then {question} And more."), (2, f"Other text. {changed}"), (3, "If the shop sells apples, who buys them all?"),
                      (4, None), (5, ""), (None, question), (1, f"Some text, then {question} And more.")])
    found = contaminated(docs, items)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 1), (2, 1), (None, 1)}
    assert {r["doc_id"] for r in without_contaminated(docs, items).collect()} == {3, 4, 5}
    unlike = {r["doc_id"]: r["consistency"] for r in contaminated(make_docs([(1, question), (2, mixed)]), items).collect()}
    assert unlike[1] == 100 and unlike.get(2, 0) < 100
    assert contaminated(docs, items.limit(0)).count() == 0


def test_each_occurrence_of_an_item_counts_by_itself(make_docs, spark):
    apples = "If Anna buys 12 apples for 3 euros and gives Anna Smith 12 more, how many apples does the shop sell in 5 days?"
    variant = apples.replace("buys 12", "buys 31").replace("3 euros", "8 dollars").replace("Anna Smith 12", "Peter Jones 77").replace("5 days", "9 weeks")
    tea = ("On Monday Anna sold 12 cups of tea, on Tuesday Anna sold 15 cups of tea and on Friday Anna sold 20 cups of tea. "
           "How many cups did Anna sell?")
    items = spark.createDataFrame([(1, apples), (2, tea)], "item_id long, text string")
    half = len(tea) // 2
    docs = make_docs([(1, f"{variant} {apples} {variant}"), (2, f"A sheet of sums. {tea}"), (3, f"{tea} {apples}"),
                      (4, f"{tea[:half]} (see the table on the next page) {tea[half:]}"), (5, "On Monday Anna sold 12 cups of tea.")])
    found = {(r["doc_id"], r["item_id"]): (r["coverage"], r["consistency"]) for r in contaminated(docs, items).collect()}
    assert set(found) == {(1, 1), (2, 2), (3, 1), (3, 2), (4, 2)}
    assert found[2, 2] == (100, 100) and found[1, 1][1] == 100


def test_names_that_open_sentences_may_change(make_docs, spark):
    often = "Tom has 5 apples. Tom buys 3 more apples at the market. How many apples does Tom have now?"
    once = "Tom has 5 red apples. He buys 3 more at the market. Then he eats one of them. How many are left?"
    items = spark.createDataFrame([(1, often), (2, once)], "item_id long, text string")
    docs = make_docs([(1, f"Some text. {often.replace('Tom', 'Mary')}"), (2, once.replace("Tom", "Mary")), (3, once.lower()),
                      (4, "Tom has 5 apples. Mary buys 3 more pears in a shop. How many does Tom have now?")])
    assert {(r["doc_id"], r["item_id"]) for r in contaminated(docs, items).collect()} == {(1, 1), (2, 2), (3, 2)}


def test_verbatim_items_are_found_in_any_case_and_length(make_docs, spark):
    named = "The village near Lake Orta sent Maria Rossi and Paolo Conti to the fair in Turin with nine goats."
    items = {1: named, 2: "Who wrote Hamlet?", 3: "What is 12 + 30 - 4 * 7?", 4: "谁写了这本关于北方大河的书？", 5: "Welche Farbe hat der Himmel über Bremen?", 6: "Yes", 7: ""}
    texts = {10: f"Before. {named.lower()} After.", 11: named.upper(), 12: "A quiz! Who wrote Hamlet? No one knows.", 13: "I know who wrote Hamlet and when.",
             14: "Sums: what is 12 + 30 - 4 * 7?", 15: "他问：谁写了这本关于北方大河的书？没有人知道。", 16: "WELCHE FARBE HAT DER HIMMEL ÜBER BREMEN?".replace("Ü", "ü"),
             17: "Yes, we can. Or so they say", 18: "word " * 300_000 + named, 19: "What is 13 + 30?"}
    found = contaminated(make_docs(list(texts.items())), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(10, 1), (11, 1), (12, 2), (14, 3), (15, 4), (16, 5), (18, 1)}


def test_many_items_are_found_like_few(make_docs, spark, monkeypatch):
    named = "The village near Lake Orta sent Maria Rossi and Paolo Conti to the fair in Turin with nine goats."
    items = spark.createDataFrame([(1, named), (2, "Who wrote Hamlet?"), (3, "Yes")], "item_id long, text string")
    docs = make_docs([(1, named), (2, f"Before. {named.lower()} After."), (3, named.upper()), (4, "A quiz! Who wrote Hamlet? No one knows."), (5, "Neither of them.")])
    few = sorted(contaminated(docs, items).collect())
    for limit in ("SENT_WINDOWS", "SENT_PLACES"):
        monkeypatch.setattr(decontamination, limit, 0)
        assert sorted(contaminated(docs, items).collect()) == few
    assert [(r["doc_id"], r["item_id"]) for r in few] == [(1, 1), (2, 1), (3, 1), (4, 2)]


def test_shards_are_even_and_slots_gapless(make_docs):
    rows = [(k if k % 3 else 7, f"text {k}") for k in range(900)] + [(None, None), (None, "")]
    out = ring.assign_shards(make_docs(rows), 24).collect()
    slots = collections.defaultdict(list)
    for r in out:
        slots[r["shard"]].append(r["slot"])
    assert len(out) == len(rows) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 24
    assert ring.assign_shards(make_docs([]), 24).count() == 0


def test_one_more_shard_moves_few_documents():
    counts = np.random.default_rng(5).poisson(3, ring.CELLS)

    def owners(shards, headroom):
        owner = np.full((ring.CELLS, counts.max()), -1)
        for cell, low, high, shard, _ in ring.settle(counts, shards, headroom):
            owner[cell, low:high] = shard
        return owner

    before, after = owners(24, 0.25), owners(25, 0.25)
    assert (before != after).sum() / counts.sum() < 0.15
    loads = np.bincount(before[before >= 0])
    assert loads.max() <= math.ceil(1.25 * counts.sum() / 24)


def test_rule_measures_match_plain_counts(spark, corpus, root, make_docs):
    odd = [(-1, None), (-2, ""), (-3, "a b a b a b a b a b a b"), (-4, "x\n\nx\n \nx y"), (-5, "word " * 30000)]
    docs = corpus.unionByName(make_docs(odd))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    labels = spark.read.parquet(f"{root}/labels.parquet")
    for r in judge(docs, labels).collect():
        text, m = texts[r["doc_id"]], r["measures"]
        found = WORD.findall(text)
        windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
        times = collections.Counter(windows)
        covered = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (m["n_words"], m["word_chars"], m["n_repeat_words"], m["n_dup_lines"]) == (
            len(found), sum(map(len, found)), len(covered), len(lines) - len(set(lines)))
        assert m["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
        assert r["base_failed"] == (len(found) < 10 or 100 * len(covered) > 20 * len(found)) and not (r["base_failed"] and r["kept"])


def test_proven_cutoffs_reject_bad_texts_only(spark, make_docs):
    good = [(k, f"this is plain text number {k} which has more than ten words in all") for k in range(1500)]
    bad = [(k, f"## $$ buy {k} ## now || %% && ** it << is >> cheap ## and || good && %% ok") for k in range(1500, 1600)]
    labels = spark.createDataFrame([(k, 1) for k, _ in good] + [(k, 0) for k, _ in bad], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in judge(make_docs(good + bad), labels).collect()}
    assert all(kept[k] for k, _ in good) and not any(kept[k] for k, _ in bad)
    # without labels nothing is proven, and only the base rules reject
    assert all(r["kept"] for r in judge(make_docs(good + bad), labels.limit(0)).collect())


def test_binomial_tail_is_exact(spark):
    rows = [(0, 10), (3, 200), (9, 1000), (40, 5000), (0, 0)]
    out = spark.createDataFrame(rows, "k long, n long").select("k", "n", binomial_tail(F.col("k"), F.col("n"), 0.01).alias("p")).collect()
    for r in out:
        exact = sum(math.comb(r["n"], i) * 0.01**i * 0.99**(r["n"] - i) for i in range(r["k"] + 1))
        assert r["p"] == 1 if r["k"] >= r["n"] * 0.01 else math.isclose(r["p"], exact, rel_tol=1e-9)


def test_classifier_tells_held_out_texts_apart(spark, corpus, root, make_docs):
    labels = spark.read.parquet(f"{root}/labels.parquet")
    docs = corpus.unionByName(make_docs([(-1, None), (-2, ""), (-3, "x" * 200000)]))
    out = score_quality(docs, labels, F.col("doc_id") % 3 == 0).collect()
    marks = {r["doc_id"]: r["quality"] for r in labels.collect()}
    assert len(out) == docs.count() and all(0 <= r["score"] <= 1 for r in out)
    scores = {q: [r["score"] for r in out if r["held_out"] and marks.get(r["doc_id"]) == q] for q in (0, 1)}
    above = sum(g > b for g in scores[1] for b in scores[0]) / len(scores[0]) / len(scores[1])
    assert above > 0.95
    assert {r["score"] for r in score_quality(make_docs([(1, "a")]), labels.limit(0), F.lit(False)).collect()} == {0.5}


def test_text_scores_beat_single_words_on_unseen_texts(corpus, make_docs):
    docs = corpus.unionByName(make_docs([(-1, None), (-2, "")]))
    out = {r["doc_id"]: r for r in class_model.score_texts(docs, F.col("doc_id") % 5 == 0).collect()}
    fold = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})
    texts = {r["doc_id"]: [*WORD.findall((r["text"] or "").translate(fold)), None] for r in docs.collect()}
    counts = collections.Counter(w for k, t in texts.items() if k % 5 for w in t)
    total = sum(counts.values())
    for k, t in texts.items():
        r = out[k]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(t), sum(counts[w] > 0 for w in t), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t), rel_tol=1e-9)
    held = [r for k, r in out.items() if k % 5 == 0]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_exchange_finds_planted_classes():
    r = np.random.default_rng(2)
    planted = r.integers(0, 3, 60)
    follows = np.array([[0.05, 0.9, 0.05], [0.05, 0.05, 0.9], [0.9, 0.05, 0.05]])
    bigrams = r.poisson(20 * follows[planted][:, planted]).astype(float)
    found = class_model.exchange_classes(bigrams, classes=3, sweeps=20)
    assert len({(a, b) for a, b in zip(planted, found)}) == 3


def test_texts_without_training_texts(make_docs):
    out = class_model.score_texts(make_docs([(1, "a b"), (2, None)]), F.lit(True)).collect()
    assert all(r["train_tokens"] == 0 and r["n_known"] == 0 and r["base_score"] == 0 for r in out)
    assert class_model.score_texts(make_docs([]), F.lit(False)).count() == 0


def test_records_refer_to_their_response(spark, scratch):
    page = ("<html><head><title>A &amp; B</title></head><body><!-- x --><script>var t='<p>';</script><p>One &lt; two</p>"
            "<a href='/next?a=1&amp;b=2'>More</a><br>café</body></html>")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Test: yes\r\n\r\n" + page.encode("latin-1")
    rows = [("<urn:1>", "http://a/", "2020-01-01T00:00:00Z", block), ("<urn:2>", "http://b/", None, b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG"),
            (None, None, None, None)]
    records = warc.derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary"))
    out = {(r["warc_type"], r["refers_to"]): r for r in records.collect()}
    assert set(out) == {("metadata", "<urn:1>"), ("conversion", "<urn:1>"), ("metadata", "<urn:2>"), ("metadata", None)}
    assert out["conversion", "<urn:1>"]["block"] == "One < two\nMore\ncafé"
    fields = out["metadata", "<urn:1>"]["block"].split("\r\n")
    assert {"title: A & B", "http-header-x-test: yes", "outlink: /next?a=1&b=2"} <= set(fields)
    assert out["metadata", "<urn:1>"]["source_digest"] == warc.digest(page.encode("latin-1"))

    warc.write_warc(records, f"{scratch}/warc")
    stored = b"".join(gzip.open(f).read() for f in sorted(glob.glob(f"{scratch}/warc/*.gz")))
    seen = 0
    while stored:
        head, _, rest = stored.partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert head.startswith(b"WARC/1.1\r\nWARC-Type: ") and rest[size:size + 4] == b"\r\n\r\n"
        stored, seen = rest[size + 4:], seen + 1
    assert seen == 4


def test_passage_inside_a_sentence_is_cut_up_to_its_clauses(make_docs):
    short = "It rains, it pours. So be it. We stay, we wait, we sing a song of old. No one minds."
    rows = [(1, f"Before that {short} After that"), (2, f"Elsewhere they said {short} and left")]
    out = {r["doc_id"]: r["text"] for r in remove_repeated_spans(make_docs(rows)).collect()}
    assert out == {1: rows[0][1], 2: "Elsewhere they said It rains, and left"}
