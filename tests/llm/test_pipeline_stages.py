"""Each stage of the corpus pipeline on small documents made up for the test."""

import random

import pytest

import corpus_pipeline as CP
from tsumiki.llm import decontamination

WORDS = [f"{a}{b}" for a in ("ba", "ko", "ri", "tel", "mun", "sa") for b in ("dor", "lin", "mes", "tak", "vi", "rena")]


def _text(seed, n=80):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


@pytest.fixture()
def stages():
    return dict(CP.STAGES)


def _rows(df, columns):
    assert df.columns == columns
    return sorted((r["doc_id"] or 0, r["text"]) for r in df.collect())


def test_quality_rules_drop_short_and_repetitive_texts(spark, root, make_docs, stages):
    good = _text(1)
    docs = make_docs([(1, good), (1, good), (2, "too short"), (3, "again and again and then once more " * 30), (4, None), (5, "")])
    assert _rows(stages["quality rules"](spark, docs, root), docs.columns) == [(1, good), (1, good)]


def test_one_document_of_each_group_of_near_duplicates_stays(spark, root, make_docs, stages):
    first, other = _text(1), _text(2)
    docs = make_docs([(3, first), (3, first), (7, first + " end"), (9, first), (5, other), (None, other), (None, _text(4)), (1, None), (2, None), (6, ""), (8, "")])
    kept = _rows(stages["near duplicates"](spark, docs, root), docs.columns)
    assert sorted(kept, key=repr) == sorted([(3, first), (5, other), (0, _text(4)), (1, None), (2, None), (6, ""), (8, "")], key=repr)


def test_later_copies_of_a_passage_are_cut(spark, root, make_docs, stages):
    passage = ". ".join(_text(s, 9) for s in range(10, 18)) + "."
    docs = make_docs([(1, f"{_text(1, 12)}. {passage}"), (2, f"{passage} {_text(2, 12)}."), (3, None)])
    out = {r["doc_id"]: r for r in stages["repeated passages"](spark, docs, root).collect()}
    assert passage in out[1]["text"] and _text(11, 9) not in out[2]["text"] and _text(2, 12) in out[2]["text"]
    assert out[2]["n_chars"] == len(out[2]["text"]) and not out[3]["text"]


def test_documents_with_a_benchmark_item_go(spark, root, make_docs, stages):
    item = spark.read.parquet(f"{root}/benchmark.parquet").orderBy("item_id").first()["text"]
    docs = make_docs([(1, f"{_text(1)} {item} {_text(2)}"), (2, _text(3)), (3, None)])
    assert [i for i, _ in _rows(stages["benchmark leaks"](spark, docs, root), docs.columns)] == [2, 3]


def test_tokens_decode_to_the_text(spark, root, make_docs, stages):
    docs = make_docs([(1, "naïve 日本語 " + _text(1)), (2, ""), (3, None)])
    out = {r["doc_id"]: r for r in stages["tokens"](spark, docs, root).collect()}
    assert out[1]["text"] == "naïve 日本語 " + _text(1) and out[1]["n_tokens"] == len(out[1]["tokens"]) > 80
    assert out[2]["tokens"] == out[3]["tokens"] == []


def test_documents_with_benchmark_items_go_however_many_items_there_are(spark, make_docs, stages, scratch, monkeypatch):
    item = "The village near Lake Orta sent Maria Rossi and Paolo Conti to the fair in Turin with nine goats."
    spark.createDataFrame([(1, item), (2, "Who wrote Hamlet?")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = make_docs([(1, _text(1)), (2, f"Before. {item.lower()} After."), (3, "A quiz! Who wrote Hamlet? No one knows."), (4, None)])
    monkeypatch.setattr(decontamination, "SENT_WINDOWS", 0)
    assert _rows(stages["benchmark leaks"](spark, docs, scratch), docs.columns) == [(1, _text(1)), (4, None)]
