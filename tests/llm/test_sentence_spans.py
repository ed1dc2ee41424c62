"""Removal of repeated passages in several scripts and against a plain version; all texts are made up here."""

import random
import re

import pytest

from tsumiki.llm.sentence_spans import SPAN, SPAN_WORDS, remove_repeated_spans

PASSAGES = {
    "zh": ("北方的大河流过山谷，河边有一座旧磨坊。每天早晨都有人来取水，然后回到村里去。", "这是第一篇文章的开头。", "另一篇文章说了别的事。"),
    "hi": ("नदी के किनारे एक पुरानी चक्की है। हर सुबह लोग वहाँ पानी लेने आते हैं। फिर वे गाँव लौट जाते हैं। ", "यह पहला लेख है। ", "दूसरा लेख कुछ और कहता है। "),
}


@pytest.mark.parametrize("lang", PASSAGES)
def test_passages_repeat_in_other_scripts(make_docs, lang):
    passage, one, other = PASSAGES[lang]
    out = {r["doc_id"]: r["text"] for r in remove_repeated_spans(make_docs([(1, one + passage), (2, other + passage)])).collect()}
    assert out == {1: one + passage, 2: other}


def plain(texts):
    """The texts without sentences that a span seen before covers, by loops over all spans."""
    cut = {k: re.findall(r"[^.]+\.\s*", t) for k, t in texts.items()}
    seen, gone = set(), set()
    for k in sorted(cut):
        for i in range(len(cut[k])):
            j = i + SPAN
            while j <= len(cut[k]) and sum(len(s.split()) for s in cut[k][i:j]) < SPAN_WORDS:
                j += 1
            if j <= len(cut[k]):
                span = tuple(" ".join(s.split()) for s in cut[k][i:j])
                gone |= {(k, x) for x in range(i, j)} if span in seen else set()
                seen.add(span)
    return {k: "".join(s for i, s in enumerate(of) if (k, i) not in gone) for k, of in cut.items()}


def test_same_as_loops_over_all_spans(make_docs):
    r = random.Random(4)
    stock = [" ".join(r.choice("abcdefgh") + str(r.randrange(9)) for _ in range(r.randint(1, 9))) + ". " for _ in range(25)]
    texts = {k: "".join(r.choice(stock) for _ in range(r.randint(1, 12))) for k in range(80)}
    texts[80] = "".join(stock) * 400
    out = {row["doc_id"]: row["text"] for row in remove_repeated_spans(make_docs(list(texts.items()))).collect()}
    assert out == plain(texts)
