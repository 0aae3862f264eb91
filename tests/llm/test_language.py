import numpy as np
import pytest

from pricelake.llm import language, queries
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support import collect_dicts, values

# Synthetic languages. Languages in the same family differ by a single syllable.
SYLLABLES = {
    "da": "sk ør en de vi aa",
    "no": "sk ør en de vi kj",
    "sv": "sk ør en de vi äl",
    "es": "la os ci ue ña",
    "pt": "la os ci ue ão",
    "xx": "漢 字 かな",
}


def generate_language_text(lang: str, seed, length: int = 40) -> str:
    return generate_text(f"{lang}{seed}", length, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    counts = dict.fromkeys(SYLLABLES, 30) | {"da": 400}
    rows = [
        (0, generate_language_text(lang, seed), lang)
        for lang in counts
        for seed in range(counts[lang])
    ]
    invalid_rows = [(1, None, "fi"), (2, "123", "et"), (3, "words", None)]
    docs = with_conflicting_columns(
        table(spark, "documents", rows + rows[:1] * 300 + invalid_rows), "texts"
    )
    return language.fit_languages(docs, texts_per_side=30)


def test_identifies_language_of_holdout_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    rows = collect_dicts(queries.document_languages(spark, sample_dir))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert len(rows) == len(labels)
    assert 0.25 < len(is_correct) / len(rows) < 0.4
    assert np.mean(is_correct) > 0.98


def test_fits_one_svm_per_family_and_per_language_pair_within_family(model):
    assert list(model.families) == ["germanic", "romance", "xx"]
    assert list(model.families.values()) == [("da", "no", "sv"), ("es", "pt"), ("xx",)]
    assert len(model.machines) == 3 + 3 + 1


def test_distinguishes_similar_languages_and_uses_full_text(spark, model):
    rows = [
        (0, generate_language_text(lang, f"new{n}").upper(), lang)
        for lang in SYLLABLES
        for n in range(60)
    ]
    rows.append(
        (
            0,
            f"{generate_language_text('es', 0, 2_000)} {generate_language_text('sv', 0, 30_000)}",
            "sv",
        )
    )
    predictions = collect_dicts(
        language.identify_languages(table(spark, "documents", rows).coalesce(1), model)
    )
    assert all(
        row["lang_pred"] == row["lang"] and 0.5 < row["score"] <= 1
        for row in predictions
    )


def test_texts_without_letters_are_undetermined(model, odd_docs):
    rows = collect_dicts(
        language.identify_languages(
            with_conflicting_columns(odd_docs, "score", "found"), model
        )
    )
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert_conflicting_columns_preserved(rows)
    for row in rows:
        has_letter = any(character.isalpha() for character in row["text"] or "")
        assert row["lang_pred"] in (SYLLABLES if has_letter else ["und"])
        assert 0 < row["score"] <= 1 if has_letter else row["score"] == 0


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("es", ("es", 1.0))]
)
def test_prediction_is_constant_with_fewer_than_two_languages(spark, lang, expected):
    docs = table(spark, "documents", [(1, "hola", lang)])
    predictions = language.identify_languages(docs, language.fit_languages(docs))
    assert values(predictions, "lang_pred", "score") == [expected]


def test_linear_svm_maximizes_margin():
    features = np.float32([[0.6, 0.8], [1, 0], [-0.6, 0.8], [-1, 0]])
    weights = language.fit_linear_svm(features, np.array([1, 1, -1, -1]), penalty=100)
    assert weights == pytest.approx([1 / 0.6, 0], abs=0.02)
