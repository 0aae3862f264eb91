from random import Random

from pyspark.sql import functions as F

from pricelake.llm import quality, queries
from pricelake.llm.quality import DEFAULT_RULES, RuleEstimate, QualityRule
from pricelake.llm.statements import QUALITY_VERDICTS_SQL
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_text,
    read_rows,
    run_duckdb_sql,
    table,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_rows, collect_dicts, values

# Synthetic texts that each fail one rule. The None entry passes every rule.
TEXTS_BY_REJECTION_REASON = {
    None: generate_text(1, 100),
    "too_short": generate_text(2, 9),
    "repeated_phrases": f"{generate_text(3, 40)} {generate_text(4, 10)} {generate_text(4, 10)}",
    "repeated_lines": "\n".join(f"{generate_text(line, 8)}\nmenu" for line in range(9)),
    "many_symbols": generate_text(5, 50).replace(" ", " | "),
    "odd_word_length": " ".join(
        generate_text(word, 9).replace(" ", "") for word in range(20)
    ),
    "few_letters": " ".join(map(str, range(1000, 1050))),
    "shouting": generate_text(6, 50).upper(),
}


def test_quality_verdicts_match_reference_sql_and_keep_clean_documents(
    spark, sample_dir
):
    rows = collect_dicts(queries.quality_verdicts(spark, sample_dir))
    assert_same_rows(rows, run_duckdb_sql(QUALITY_VERDICTS_SQL, sample_dir))
    is_kept = {row["doc_id"]: row["kept"] for row in rows}
    is_correct = [
        is_kept[row["doc_id"]] == row["quality"]
        for row in read_rows(sample_dir, "labels")
    ]
    assert sum(is_correct) > 0.97 * len(is_correct)


def test_quality_verdicts_match_reference_sql_on_edge_case_and_repetitive_texts(
    spark, tmp_path
):
    rng = Random(3)
    fragments = ["a ", "a ", "b ", "b\n", "\n", " \n", "#\r\n"]
    repetitive = [
        "".join(rng.choices(fragments, k=length % 40)) for length in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        generate_text("long", 3000),
        *TEXTS_BY_REJECTION_REASON.values(),
        *repetitive,
    ]
    data_dir = write_tables(tmp_path, documents=enumerate(texts))
    actual = collect_dicts(queries.quality_verdicts(spark, data_dir))
    assert_same_rows(actual, run_duckdb_sql(QUALITY_VERDICTS_SQL, data_dir))


def test_each_rule_rejects_its_target_text_regardless_of_rule_order(spark):
    docs = table(spark, "reason string, text string", TEXTS_BY_REJECTION_REASON.items())
    for rules in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        results = values(
            quality.apply_cascade(docs, rules), "reason", "rejected_by", "kept"
        )
        assert all(
            actual == reason and kept == (reason is None)
            for reason, actual, kept in results
        )


def test_cascade_short_circuits_after_first_rejection(spark):
    fails_on_empty_text = QualityRule(
        "fragile", lambda get_metric: F.lit(1) / get_metric("n_words") > 1
    )
    docs = table(spark, "documents", [(1, ""), (2, generate_text(1, 20))])
    result_df = quality.apply_cascade(docs, [DEFAULT_RULES[0], fails_on_empty_text])
    assert values(result_df, "doc_id", "kept") == [(1, False), (2, True)]


def test_estimate_rules_measures_cost_and_rejection_rate(spark):
    docs = table(
        spark,
        "documents",
        [(i, generate_text(i, 400 if i % 4 else 3)) for i in range(400)],
    )
    too_short, repetition = quality.estimate_rules(
        docs, quality.BASE_RULES, sample_rows=1000
    )
    assert (too_short.rejected_share, repetition.rejected_share) == (0.25, 0)
    assert 0 < too_short.nanoseconds < repetition.nanoseconds


def test_rules_are_ordered_by_rejections_per_cost():
    rule_stats = {
        "idle": (0, 5),
        "slow": (0.9, 900),
        "quick": (0.1, 10),
        "free": (0, 0),
    }
    estimates = [
        RuleEstimate(QualityRule(name, None), *stats)
        for name, stats in rule_stats.items()
    ]
    order = [rule.name for rule in quality.order_rules(estimates)]
    assert order == ["quick", "slow", "free", "idle"]


def test_evaluates_all_edge_case_rows_and_preserves_columns(odd_docs):
    docs = with_conflicting_columns(odd_docs, "kept", "n_words")
    rows = collect_dicts(quality.evaluate_quality(docs, report=["n_words"]))
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert_conflicting_columns_preserved(rows)
    assert {row["n_words"] for row in rows if row["kept"]} == {60, 30_000}
