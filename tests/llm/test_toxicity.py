"""Tests for the toxicity classifier. Toxic terms such as "grobnik" are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricelake.llm import queries, recipes, toxicity, toxicity_features
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support import collect_dicts, values

LEXICON = toxicity_features.Lexicon(
    pa.array(["grobnik"]), np.array([3]), np.array([0]), 0.1
)


def extract_features(*texts, counted_as=None) -> list[dict]:
    labels = pa.array([counted_as] * len(texts), pa.int32())
    rows = toxicity_features.extract_dense_features(pa.array(texts), LEXICON, labels)
    return [dict(zip(toxicity_features.FEATURES, row)) for row in rows]


@pytest.fixture(scope="module")
def model(spark):
    insults = ["you grobnik", "what a zarflut", "grobnik, zarflut!"]
    ids = range(100, 400)
    rows = [
        (i, f"{generate_text(i, 40)} {insults[i % 3] if i % 5 == 0 else ''}")
        for i in ids
    ]
    labels = [(i, int(i % 5 == 0)) for i in ids]
    edge_case_labels = [
        (None, 1),
        (0, 0),
        (3, None),
        (50, 0),
        (50, 0),
        (51, 0),
        (100, 0),
        (999, 1),
    ]
    docs = with_conflicting_columns(
        table(spark, "documents", rows + EDGE_CASE_DOCUMENTS), "toxic"
    )
    labels_df = with_conflicting_columns(
        table(spark, "labels", labels + edge_case_labels)
    )
    return toxicity.fit_toxicity(docs, labels_df, trees=5)


def test_classifies_holdout_documents_without_label_leakage(spark, sample_dir):
    scored = queries.toxicity_scores(spark, sample_dir)
    label_by_id = {
        row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")
    }
    holdout = [
        row
        for row in collect_dicts(scored)
        if row["held_out"] and row["doc_id"] in label_by_id
    ]
    preds_by_label = [
        [row["predicted"] for row in holdout if label_by_id[row["doc_id"]] == y]
        for y in (0, 1)
    ]
    assert np.mean(preds_by_label[0]) < 0.03
    assert np.mean(preds_by_label[1]) > 0.6

    docs, labels = (
        recipes.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped = F.when(recipes.is_toxicity_holdout(), 1 - labels.toxic).otherwise(
        labels.toxic
    )
    retrained = recipes.train_toxicity_model(
        docs.repartition(3), labels.withColumn("toxic", flipped)
    )
    assert values(retrained.score(docs), "doc_id", "score") == values(
        scored, "doc_id", "score"
    )


def test_detects_obfuscated_inflected_and_trailing_insults(spark, model):
    suffixes = ["", "GROBNIK zarflut!!", "gr0bn1k z@rflut", "grobniks zarfluts"]
    texts = [f"{generate_text('new', 40)} {suffix}" for suffix in suffixes]
    texts.append(generate_text("long", 20_000) + " you grobnik zarflut" * 600)
    scored = model.score(table(spark, "documents", enumerate(texts)))
    assert [flag for _, flag in values(scored, "doc_id", "predicted")] == [
        0,
        1,
        1,
        1,
        1,
    ]


def test_scores_edge_case_rows_and_preserves_columns(model, odd_docs):
    rows = collect_dicts(
        model.score(with_conflicting_columns(odd_docs, "score", "prediction", "raw"))
    )
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert_conflicting_columns_preserved(rows)
    assert all(0 <= row["score"] < 0.3 and row["predicted"] == 0 for row in rows)
    assert len({row["score"] for row in rows if not row["text"]}) == 1

    conflicting_df = with_conflicting_columns(odd_docs, "score", "predicted")
    assert values(model.drop_toxic(conflicting_df)) == values(conflicting_df)


def test_calibration_is_monotonic(model):
    assert (np.diff(model.calibration.predictions.toArray()) >= 0).all()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(3, 0)], 0.0), ([(3, 1), (4, 1)], 1.0)]
)
def test_falls_back_to_base_rate_with_fewer_than_two_classes(
    spark, odd_docs, labels, score
):
    fitted = toxicity.fit_toxicity(odd_docs, table(spark, "labels", labels))
    assert set(values(fitted.score(odd_docs), "score")) == {(score,)}


def test_fits_with_only_two_labelled_texts(spark, odd_docs):
    fitted = toxicity.fit_toxicity(
        odd_docs, table(spark, "labels", [(1, 0), (3, 1)]), trees=2
    )
    assert all(0 <= score <= 1 for (score,) in values(fitted.score(odd_docs), "score"))


def test_dense_features_have_expected_values():
    targeted, distant, empty = extract_features(
        "YOU are gr0bnik!!", "grobnik a b c d e you", ""
    )
    assert targeted["firm_density"] == targeted["second_person_proximity"] == 1 / 3
    assert targeted["capital_rate"] == targeted["obfuscation_rate"] == 1 / 3
    assert targeted["punctuation_rate"] == 2 / 15
    assert (distant["firm_terms"], distant["second_person_proximity"]) == (1, 0)
    assert not any(empty.values())


def test_training_features_use_leave_one_out_counts():
    [unseen], [seen] = extract_features("grobnik"), extract_features(
        "grobnik", counted_as=1
    )
    assert seen["strongest_evidence"] == pytest.approx(
        unseen["strongest_evidence"] * 2 / 3
    )
