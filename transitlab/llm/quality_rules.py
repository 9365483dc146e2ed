"""Quality rules whose cutoffs carry a guarantee.

A rule rejects documents in which a measure (share of symbols, repeated words, ...) is above a
cutoff. Every stratum has one score for all measures: an order in which cutoffs are added, those
that single out bad documents first. How many good documents that costs is tested on labelled ones,
one addition after the other: it goes on while a rate of false rejections above the limit can be
ruled out by an exact binomial test.

The order depends on no document labelled good and the first failure ends it, so each test may use
the whole chance of error of its stratum, and the limit holds for all rules together. The strata
share the stated chance of error (Bonferroni).
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlab.llm.tables import quoted, written

SPACE = r"[\x20\x09-\x0D]+"

#: Candidate cutoffs of each measure, fixed before any label is seen.
CUTOFFS = {
    "symbol_share": (0.02, 0.05, 0.1, 0.2, 0.4),
    "repeat_share": (0.1, 0.2, 0.3, 0.4),
    "duplicate_line_share": (0.1, 0.2, 0.3, 0.5),
    "shout_share": (0.2, 0.4, 0.6, 0.8),
}

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the struct column ``_measures``: counts of words, symbols and repeats.

    Null and empty texts count 0 everywhere. ``n_repeat_words`` counts the words in three-word
    windows that the text has twice or more.
    """
    text = F.coalesce(F.col(quoted(text_col)).cast("string"), F.lit(""))
    step = docs.withColumn("_words", F.array_remove(F.split(text, SPACE), ""))
    step = step.withColumn("_lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    step = step.withColumn("_n", F.size("_words"))
    # (hash, place) of every window in order: repeated windows are neighbours
    step = step.withColumn(
        "_windows",
        F.expr("""CASE WHEN _n < 4 THEN array() ELSE sort_array(transform(sequence(0, _n - 3),
            i -> struct(xxhash64(_words[i], _words[i + 1], _words[i + 2]) AS h, i AS i))) END"""),
    )
    step = step.withColumn(
        "_repeated",
        F.expr("""sort_array(transform(filter(_windows, (w, k) ->
            (k > 0 AND _windows[greatest(k - 1, 0)].h = w.h)
            OR (k < size(_windows) - 1 AND _windows[least(k + 1, size(_windows) - 1)].h = w.h)), w -> w.i))"""),
    )
    covered = F.expr("""aggregate(_repeated, named_struct('n', 0L, 'last', -3),
        (a, i) -> named_struct('n', a.n + least(3, i - a.last), 'last', i), a -> a.n)""")
    joined = F.array_join("_words", "")
    counts = {
        "n_words": F.col("_n"),
        "word_chars": F.char_length(joined),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": covered,
        "n_lines": F.size("_lines"),
        "n_shouted": F.regexp_count(text, F.lit(r"[A-Z!]")),
    }
    measures = F.struct(*[value.cast("bigint").alias(name) for name, value in counts.items()])
    return step.withColumn("_measures", measures).drop("_words", "_lines", "_n", "_windows", "_repeated")


def shares() -> dict[str, Column]:
    """The measures that rules compare with cutoffs, each from 0 to 1."""

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(f"_measures.{part}", f"_measures.{whole}"), F.lit(0.0))

    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"),
        "shout_share": share("n_shouted", "word_chars"),
    }


def base_failed() -> Column:
    """Under 50 words, or over half of the words in repeated windows."""
    return (F.col("_measures.n_words") < 50) | (100 * F.col("_measures.n_repeat_words") > 50 * F.col("_measures.n_words"))


def binomial_tail(rejected: int, total: int, limit: float) -> float:
    """P(X <= rejected) for X binomial with ``total`` draws of chance ``limit``, exactly."""
    term = total * math.log1p(-limit)
    terms = [term]
    for k in range(1, rejected + 1):
        term += math.log((total - k + 1) / k * limit / (1 - limit))
        terms.append(term)
    most = max(terms)
    return math.exp(most) * math.fsum(math.exp(t - most) for t in terms)


def cutoff_order(bad: Mapping[tuple, int], others: Mapping[tuple, int]) -> Iterator[tuple[int, ...]]:
    """Ever stricter rules; each is the number of cutoffs a document may exceed, by measure.

    ``bad`` and ``others`` count documents labelled bad and unlabelled ones by the cutoffs they
    exceed. The next cutoff is the one whose further rejections have the largest share of bad
    documents; the order ends when none rejects more of them.
    """
    bad, others = dict(bad), dict(others)
    allowed = [len(c) for c in CUTOFFS.values()]
    while True:
        steps = []
        for rule, most in enumerate(allowed):
            for level in range(most):
                caught, lost = (sum(n for x, n in cells.items() if x[rule] > level) for cells in (bad, others))
                if caught:
                    steps.append((caught / (caught + lost), caught, -lost, level, rule))
        if not steps:
            return
        *_, level, rule = max(steps)
        allowed[rule] = level
        bad, others = ({x: n for x, n in cells.items() if x[rule] <= level} for cells in (bad, others))
        yield tuple(allowed)


def fit_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    stratum_col: str = "lang",
    good_col: str = "quality",
    most_rejected: float = 0.02,
    error: float = 0.05,
) -> dict[tuple[str | None, str], float]:
    """The cutoff for each (stratum, measure), where one is safe.

    ``measured`` has ids, strata and ``_measures``; ``labels`` has ids and 1 for good documents.
    All labelled documents are used, but for those that the base rules reject anyway. A stratum
    without documents labelled bad takes those of all others to order its cutoffs. With
    chance 1 - ``error``, no stratum loses over ``most_rejected`` of its good documents.
    """
    known = labels.where(F.col(quoted(good_col)).isNotNull()).groupBy(F.col(quoted(id_col)).alias("_known_id"))
    known = known.agg(F.max((F.col(quoted(good_col)) == 1).cast("int")).alias("_good"))
    levels = [sum((value > c).cast("int") for c in CUTOFFS[rule]).alias(rule) for rule, value in shares().items()]
    held = measured.where(~base_failed()).join(known, F.col(quoted(id_col)) == F.col("_known_id"), "left")
    held = held.select(F.col(quoted(stratum_col)).cast("string").alias("stratum"), F.col("_good").alias("good"), *levels)
    cells = written(held.groupBy("stratum", "good", *CUTOFFS).agg(F.count("*").alias("n")), "documents-by-cutoffs")
    # strata with too few good documents can't have cutoffs; they count together, for the order of others
    enough = cells.where("good = 1").groupBy(F.col("stratum").alias("_of")).agg(F.sum("n").alias("_good"))
    enough = enough.where(F.col("_good") >= math.log(error) / math.log(1 - most_rejected)).select("_of", F.lit(True).alias("_enough"))
    cells = cells.join(enough, F.col("stratum").eqNullSafe(F.col("_of")), "left")
    kept = F.coalesce(F.col("_enough"), F.lit(False))
    cells = cells.where(kept | (F.col("good") == 0)).groupBy(kept.alias("tested"), F.when(kept, F.col("stratum")).alias("stratum"), "good", *CUTOFFS)
    cells = cells.agg(F.sum("n").alias("n"))
    strata: dict = defaultdict(lambda: {1: {}, 0: {}, None: {}})
    for is_tested, stratum, good, *exceeded, n in cells.collect():
        strata[is_tested, stratum][good][tuple(exceeded)] = n
    tested = {s: own for (is_tested, s), own in strata.items() if is_tested}
    bad: Counter = sum((Counter(own[0]) for own in strata.values()), Counter())
    cutoffs = {}
    for stratum, own in tested.items():
        total = sum(own[1].values())
        for allowed in cutoff_order(own[0] or bad, own[None]):
            rejected = sum(n for x, n in own[1].items() if any(a > b for a, b in zip(x, allowed)))
            # a rate at or above the limit can't be ruled out, whatever the rest
            if rejected > total * most_rejected or binomial_tail(rejected, total, most_rejected) > error / len(tested):
                break
            cutoffs |= {(stratum, rule): CUTOFFS[rule][n] for rule, n in zip(CUTOFFS, allowed) if n < len(CUTOFFS[rule])}
    return cutoffs


def rejected_by(cutoffs: Mapping[tuple[str | None, str], float], stratum_col: str = "lang") -> Column:
    """True where a measure is above the cutoff of the document's stratum."""
    stratum = F.col(quoted(stratum_col)).cast("string")
    values = shares()
    found = F.lit(False)
    for (own, rule), cutoff in sorted(cutoffs.items(), key=str):
        found = found | (stratum.eqNullSafe(F.lit(own)) & (values[rule] > cutoff))
    return found


def quality_verdicts(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    good_col: str = "quality",
    **limits,
) -> DataFrame:
    """The counts and the verdict of every document row: ``id``, counts, ``base_failed``, ``kept``.

    A document is kept unless the base rules or a cutoff of its stratum reject it. Null and empty
    texts have no words and fail; a null stratum is one of its own; repeated rows get a verdict
    each. ``limits`` goes to ``fit_cutoffs``.
    """
    narrow = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(stratum_col)).alias("stratum"), F.col(quoted(text_col)).alias("text"))
    measured = written(measure(narrow).drop("text"), "document-measures")
    known = labels.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(good_col)).alias("good"))
    cutoffs = fit_cutoffs(measured, known, "id", "stratum", "good", **limits)
    counts = [F.col(f"_measures.{c}").alias(c) for c in COUNTS]
    kept = ~base_failed() & ~rejected_by(cutoffs, "stratum")
    return measured.select("id", *counts, base_failed().alias("base_failed"), kept.alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that ``quality_verdicts`` rejects; rows without an id all stay."""
    rejected = quality_verdicts(docs, labels, id_col, **options).where("NOT kept").select(F.col("id").alias("_rejected_id"))
    return docs.join(written(rejected.distinct(), "rejected-documents"), F.col(quoted(id_col)) == F.col("_rejected_id"), "left_anti")
