"""Heuristic quality rules, applied as a cascade that stops at a document's first failure.

Each rule is timed on a sample, where its rejections are counted too. The rules then run in order
of rejections per unit of time, so costly rules only see what the cheap ones let through. The
order changes the cost and never the verdict. Everything runs in the JVM.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.frames import compute_once, pack_columns, unpack_columns
from pricelake.llm.text_measures import MEASURES
from pricelake.llm.words import split_words

Measure = Callable[[str], Column]


class QualityRule(NamedTuple):
    """A reason to reject a text. ``rejects`` looks up ``MEASURES`` by name; null passes."""

    name: str
    rejects: Callable[[Measure], Column]


class RuleEstimate(NamedTuple):
    """The share of sampled documents that a rule rejects, and its mean time for one of them."""

    rule: QualityRule
    rejected_share: float
    nanoseconds: float


BASE_RULES = (
    QualityRule("too_short", lambda of: of("n_words") < 10),
    QualityRule(
        "repeated_phrases", lambda of: 100 * of("n_repeat_words") > 20 * of("n_words")
    ),
)

DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule(
        "repeated_lines",
        lambda of: (of("n_dup_lines") > 0)
        & (100 * of("n_dup_lines") > 30 * of("n_lines")),
    ),
    QualityRule("many_symbols", lambda of: 100 * of("n_symbols") > 25 * of("n_words")),
    QualityRule(
        "odd_word_length",
        lambda of: ~F.try_divide(of("word_chars"), of("n_words")).between(2, 20),
    ),
    QualityRule(
        "few_letters", lambda of: 100 * of("n_letters") < 50 * of("word_chars")
    ),
    QualityRule("shouting", lambda of: 100 * of("n_capitals") > 50 * of("word_chars")),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2_000,
) -> DataFrame:
    """Order ``rules`` on a sample of about ``sample_rows`` documents, then ``apply_cascade``."""
    estimates = estimate_rules(docs, rules, sample_rows, report)
    return apply_cascade(docs, order_rules(estimates), report)


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    sample_rows: int,
    report: Sequence[str] = (),
) -> list[RuleEstimate]:
    """Run every rule on a sample. Without any document, all figures are 0.

    The clock is read inside the tasks, between the rules, so scheduling does not blur the times.
    The measures in ``report`` are needed anyway, and so are charged to no rule.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample, measure = _with_measures(docs.select("text").sample(share, seed=0), report)
    clock = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime"))
    steps = [clock]
    for rule in rules:
        # Inside a lambda, work that two rules share is not hoisted out of the timed stretch.
        rejects = F.exists(F.array(F.lit(0)), lambda _: rule.rejects(measure))
        steps += [rejects.cast("long"), clock]

    trace = F.col("trace")
    figures = [
        F.array(
            F.avg(F.zeroifnull(trace[step])), F.avg(trace[step + 1] - trace[step - 1])
        )
        for step in range(1, len(steps), 2)
    ]
    means = (
        sample.select(F.array(*steps).alias("trace")).agg(F.array(*figures)).first()[0]
    )
    return [
        RuleEstimate(rule, share or 0.0, time or 0.0)
        for rule, (share, time) in zip(rules, means)
    ]


def order_rules(estimates: Sequence[RuleEstimate]) -> list[QualityRule]:
    """Most rejections per unit of time first; among equals, the cheaper rule."""

    def priority(estimate: RuleEstimate) -> tuple[float, float]:
        return (
            -estimate.rejected_share / max(estimate.nanoseconds, 1.0),
            estimate.nanoseconds,
        )

    return [estimate.rule for estimate in sorted(estimates, key=priority)]


def apply_cascade(
    docs: DataFrame, rules: Sequence[QualityRule], report: Sequence[str] = ()
) -> DataFrame:
    """Add ``kept``, and ``rejected_by``: the first of ``rules`` that rejects the text, or null.

    The measures named in ``report`` are added for every document and reused by the rules. Any other
    is computed only when the cascade reaches a rule that needs it.

    A null text is judged as an empty one. Every row is judged on its own text, so ids, repeated
    rows and other columns play no part, and an empty table stays empty.
    """
    measured, measure = _with_measures(docs, report)
    verdict = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        verdict = verdict.when(rule.rejects(measure), rule.name)
    judged = measured.withColumn("rejected_by", verdict).withColumn(
        "kept", F.isnull("rejected_by")
    )
    return unpack_columns(judged, *report, "kept", "rejected_by")


def _with_measures(docs: DataFrame, report: Sequence[str]) -> tuple[DataFrame, Measure]:
    """Documents with the measures in ``report``, and the way to any measure of these rows."""

    def computed(name: str) -> Column:
        return MEASURES[name](F.col("text"), F.col("words")).cast("long")

    texts = pack_columns(docs, text=F.coalesce("text", F.lit("")))
    rows = texts.withColumn("words", compute_once(split_words("text")))
    if report:
        known = compute_once(F.struct(*[computed(name).alias(name) for name in report]))
        rows = rows.withColumn("known", known).select(*rows.columns, "known.*")
    return rows, lambda name: F.col(name) if name in report else computed(name)
