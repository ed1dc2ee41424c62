"""Quality rules whose cutoffs come with a guarantee on how many good texts they reject.

Each rule rejects texts that hold too much of something: symbols, capitals,
exclamation marks, repeated passages or repeated lines. A cutoff is used in a
stratum (a language) only if labelled texts prove it harmless there: the exact
binomial test must refute that the rule rejects more than ``RISK`` divided by
the number of rules of the good texts. A rule's cutoffs are tested from the
loosest on, up to the first that fails, which needs no correction; the level is
divided by the number of (stratum, rule) sequences. So with probability
``1 - LEVEL``, no stratum loses more than ``RISK`` of its good texts. Of the
proven cutoffs, the one that tells bad from good texts best is taken.

Everything is DataFrame functions. Texts are read once; what follows works on
their measures.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsumiki.session import checkpoint_root

#: Share of a stratum's good texts that all rules together may reject, and the chance that this fails anywhere.
RISK, LEVEL = 0.05, 0.05
#: Cutoffs of every rule, fixed beforehand.
CUTOFFS = [0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03]
#: Most strata whose cutoffs are broadcast; with more, they are joined by a shuffle.
BROADCAST_STRATA = 10_000

_GAP, _WORD = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"
_SYMBOLS, _CAPITALS = r"[#*$%&|<>]", "[A-Z]"
_WINDOW = 5


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for each row, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside a window of five that the text holds twice or more."""
    def covered(windows: Column) -> Column:
        # equal windows are neighbours once sorted by key; places come out as the first word of each
        ordered = F.sort_array(F.transform(windows, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
        places = _let(ordered, lambda o: F.sort_array(F.transform(
            F.filter(F.transform(o, lambda x, i: F.struct(
                x["at"].alias("at"), (F.get(o, i - 1)["key"].eqNullSafe(x["key"]) | F.get(o, i + 1)["key"].eqNullSafe(x["key"])).alias("twice"))),
                lambda x: x["twice"]), lambda x: x["at"])))
        return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-_WINDOW).alias("last")), lambda acc, at: F.struct(
            (acc["n"] + F.least(F.lit(_WINDOW), at - acc["last"])).alias("n"), at.alias("last")), lambda acc: acc["n"])

    keys = _let(F.transform(words, lambda word: F.xxhash64(word)), lambda w: F.when(F.size(w) >= _WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(w) - _WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(_WINDOW)]))))
    return F.coalesce(_let(keys, lambda k: F.when(F.size(F.array_distinct(k)) < F.size(k), covered(k))), F.lit(0))


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts in place of ``text``: one struct column ``measures``.

    It holds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_lines, n_capitals and n_exclamations, all bigint. Words are cut at ASCII
    white space. A null text has no words, like an empty one.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words = F.array_remove(F.split(body, _GAP), "")
    lines = F.filter(F.split(body, "\n"), lambda line: F.rlike(line, F.lit(_WORD)))
    counted = _let(words, lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), _repeated_words(w).alias("n_repeat_words")))
    of_lines = _let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "measures")]
    first = docs.select(*rest, counted.alias("_w"), of_lines.alias("_l"),
                        F.regexp_count(body, F.lit(_SYMBOLS)).alias("_s"), F.regexp_count(body, F.lit(_CAPITALS)).alias("_u"),
                        F.regexp_count(body, F.lit("!")).alias("_e"))
    fields = {"n_words": "_w.n_words", "word_chars": "_w.word_chars", "n_symbols": "_s", "n_dup_lines": "_l.n_dup_lines",
              "n_repeat_words": "_w.n_repeat_words", "n_lines": "_l.n_lines", "n_capitals": "_u", "n_exclamations": "_e"}
    return first.select(*rest, F.struct(*[F.col(c).cast("long").alias(n) for n, c in fields.items()]).alias("measures"))


def _shares() -> dict[str, Column]:
    """What each rule compares with its cutoff; null where the text has none of the whole."""
    m = F.col("measures")
    return {"symbols": m["n_symbols"] / F.nullif(m["word_chars"], F.lit(0)),
            "capitals": m["n_capitals"] / F.nullif(m["word_chars"], F.lit(0)),
            "exclamations": m["n_exclamations"] / F.nullif(m["word_chars"], F.lit(0)),
            "repeats": m["n_repeat_words"] / F.nullif(m["n_words"], F.lit(0)),
            "lines": m["n_dup_lines"] / F.nullif(m["n_lines"], F.lit(0))}


def base_failed() -> Column:
    """Texts of under ten words, or with over a fifth of the words in repeated windows."""
    m = F.col("measures")
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def binomial_tail(successes: Column, trials: Column, chance: float) -> Column:
    """P(X <= successes) for X binomial, exact; 1 from the expected number of successes on.

    Terms are built up as logarithms, so that many trials do not underflow.
    """
    import math

    odds = math.log(chance / (1 - chance))
    none = trials * math.log(1 - chance)
    steps = F.when(successes >= 1, F.sequence(F.lit(1).cast("long"), successes)).otherwise(F.array().cast("array<bigint>"))
    total = F.aggregate(
        steps, F.struct(none.alias("term"), F.exp(none).alias("sum")),
        lambda acc, i: _let(acc["term"] + F.log((trials - i + 1) / i) + odds,
                            lambda term: F.struct(term.alias("term"), (acc["sum"] + F.exp(term)).alias("sum"))),
        lambda acc: acc["sum"])
    return F.when(successes >= trials * chance, F.lit(1.0)).otherwise(total)


def proven_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", doc_id: str = "doc_id",
                   label: str = "quality") -> DataFrame:
    """(stratum, cutoffs): for each stratum, a map from rule to its cutoff, rules without a proven one left out.

    ``labels`` marks good texts with 1 and bad ones with 0; null labels are
    ignored, and a document labelled both ways counts as bad. Strata with too
    few labelled texts to prove anything have no row.
    """
    marks = labels.where(F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("_id")).agg(F.min(label).alias("_good"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), share.alias("share")) for name, share in _shares().items()])
    # base failures are rejected anyway, and say nothing about the cutoffs
    labelled = (measured.where(~base_failed()).join(marks, measured[doc_id] == F.col("_id"))
                .select(F.col(stratum).cast("string").alias("stratum"), "_good", F.explode(rules).alias("r")))
    over = [F.sum(F.when(F.col("r.share") > c, 1).otherwise(0)).alias(f"c{i}") for i, c in enumerate(CUTOFFS)]
    counts = labelled.groupBy("stratum", "r.rule", "_good").agg(F.count(F.lit(1)).alias("n"), *over)
    levels = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(c).alias("cutoff"), F.col(f"c{i}").alias("k")) for i, c in enumerate(CUTOFFS)])
    counts = counts.select("stratum", "rule", "_good", "n", F.inline(levels))
    good, bad = F.col("_good") == 1, F.col("_good") == 0
    tests = (counts.groupBy("stratum", "rule", "step", "cutoff")
             .agg(F.coalesce(F.sum(F.when(good, F.col("n"))), F.lit(0)).alias("n"),
                  F.coalesce(F.sum(F.when(good, F.col("k"))), F.lit(0)).alias("k"),
                  F.coalesce(F.sum(F.when(bad, F.col("k"))) / F.sum(F.when(bad, F.col("n"))), F.lit(0.0)).alias("caught"))).checkpoint()
    sequences = max(1, tests.select("stratum", "rule").distinct().count())
    chance = binomial_tail(F.col("k"), F.col("n"), RISK / len(_shares()))
    tests = tests.withColumn("proven", chance <= LEVEL / sequences)
    failed = F.coalesce(F.min(F.when(~F.col("proven"), F.col("step"))), F.lit(len(CUTOFFS)))
    steps = F.collect_list(F.struct((F.col("caught") - F.col("k") / F.col("n")).alias("gain"), F.col("cutoff"), F.col("step"), F.col("caught")))
    best = (tests.groupBy("stratum", "rule").agg(failed.alias("failed"), steps.alias("steps"))
            .withColumn("best", F.array_max(F.filter("steps", lambda s: (s["step"] < F.col("failed")) & (s["caught"] > 0))))
            .where("best is not null"))
    return best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "best.cutoff"))).alias("cutoffs"))


def _with_verdicts(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """``measured`` (doc_id, stratum, measures and any other columns) with base_failed and kept."""
    marks = labels.select("doc_id", "quality")
    cutoffs = proven_cutoffs(measured, marks, "stratum").withColumnRenamed("stratum", "_stratum").checkpoint()
    cutoffs = F.broadcast(cutoffs) if cutoffs.count() <= BROADCAST_STRATA else cutoffs
    over = F.lit(False)
    for name, share in _shares().items():
        over = over | F.coalesce(share > F.col("cutoffs")[name], F.lit(False))
    return (measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
            .select(*measured.columns, base_failed().alias("base_failed"), (~base_failed() & ~over).alias("kept")))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, text_key, measures, base_failed and kept for every document.

    ``text_key`` is ``xxhash64`` of the text. A text is kept unless it fails
    the base rules or exceeds a proven cutoff of its stratum. Null and empty
    texts fail the base rules. Documents without a stratum share one. Repeated
    rows get equal results. Without labels, only the base rules reject.
    """
    slim = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_key"),
                       F.col(stratum).cast("string").alias("stratum"), F.col(text).alias("text"))
    marks = labels.withColumnRenamed(doc_id, "doc_id")
    return _with_verdicts(text_measures(slim).checkpoint(), marks).drop("stratum")


def keep_good_texts(docs: DataFrame, labels: DataFrame, stratum: str = "lang", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, all columns as they are.

    Whole rows are stored beside their measures, in a new folder next to the
    session's checkpoints. The cutoffs read the measures only, and the verdict
    is a filter on the stored rows, so no text is shuffled.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("doc_id"), F.col(stratum).cast("string").alias("stratum"), F.col(text).alias("text"))
    path = f"{checkpoint_root(docs.sparkSession)}/measured-{uuid.uuid4()}"
    text_measures(rows).write.parquet(path)
    measured = docs.sparkSession.read.parquet(path)
    return _with_verdicts(measured, labels.withColumnRenamed(doc_id, "doc_id")).where("kept").select("row.*")
