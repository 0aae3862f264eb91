"""Two-stage language identification: predict the family, then the language within it.

Texts are represented by hashed character n-gram features. The family is predicted by one-vs-rest
linear support vector machines (SVMs). Languages within a family are similar, so they are separated
by one-vs-one SVMs, and the language with the most votes is chosen. Each SVM is fitted in a separate
task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm import batches
from pricelake.llm.frames import pack_columns, with_session_defaults, unpack_columns
from pricelake.llm.words import text_or_empty
from pricelake.runtime import materialize

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Any other language forms its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "finnic": ("et", "fi"),
    "indic": ("hi", "mr", "ne"),
    "malayic": ("id", "ms"),
    "turkic": ("az", "kk", "tr", "uz"),
}

MAX_LANGUAGES = 1_000
LONGEST_NGRAM = 4
_BUCKET_BITS = 13
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ROWS_PER_CHUNK = 256
# Sigmoid slope for converting a margin to a confidence: a text on the margin boundary scores 0.98.
_SCORE_STEEPNESS = 4.0

# The languages in a binary classifier's positive and negative classes.
BinaryProblem = tuple[tuple[str, ...], tuple[str, ...]]


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages, grouped by family, and the SVM weights for each binary problem."""

    families: Mapping[str, tuple[str, ...]]
    machines: Mapping[BinaryProblem, np.ndarray]

    def predict(self, profiles: np.ndarray) -> pa.StructArray:
        """Predict the family, language and score for each row from ``compute_ngram_profiles``."""
        family_names, languages = np.full((2, len(profiles)), UNDETERMINED, object)
        scores = np.zeros(len(profiles))
        if self.families:
            family_ids, confidence = self._choose_family(profiles)
            for index, (family, members) in enumerate(self.families.items()):
                rows = np.flatnonzero((family_ids == index) & profiles.any(axis=1))
                member_ids, margins = self._choose_member(profiles[rows], members)
                family_names[rows], languages[rows] = (
                    family,
                    np.array(members, object)[member_ids],
                )
                scores[rows] = confidence[rows] / (
                    1 + np.exp(-_SCORE_STEEPNESS * margins)
                )
        fields = [
            pa.array(family_names, pa.string()),
            pa.array(languages, pa.string()),
            scores,
        ]
        return pa.StructArray.from_arrays(fields, ["family", "lang_pred", "score"])

    def _choose_family(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        margins = np.zeros((len(profiles), len(self.families)))
        for index, problem in enumerate(_build_one_vs_rest_problems(self.families)):
            margins[:, index] = self._margins(profiles, problem)
        shifted = margins - margins.max(axis=1, keepdims=True)
        return margins.argmax(axis=1), 1 / np.exp(_SCORE_STEEPNESS / 2 * shifted).sum(
            axis=1
        )

    def _choose_member(
        self, profiles: np.ndarray, members: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-voted language's index and minimum margin; the higher margin breaks ties."""
        votes = np.zeros((len(members), len(profiles)))
        min_margins = np.full_like(votes, np.inf)
        for i, j in combinations(range(len(members)), 2):
            margins = self._margins(profiles, ((members[i],), (members[j],)))
            for member, member_margins in ((i, margins), (j, -margins)):
                votes[member] += member_margins > 0
                min_margins[member] = np.minimum(min_margins[member], member_margins)
        candidate_margins = np.where(votes == votes.max(axis=0), min_margins, -np.inf)
        return candidate_margins.argmax(axis=0), candidate_margins.max(axis=0)

    def _margins(self, profiles: np.ndarray, problem: BinaryProblem) -> np.ndarray:
        # Unlike a matrix product, einsum rounds a row identically at any position in the batch.
        return np.einsum("ij,j->i", profiles, self.machines[problem])


def fit_languages(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    texts_per_side: int = 1_000,
    penalty: float = 1.0,
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns of ``docs``.

    Each SVM uses at most ``texts_per_side`` texts per class, rounded up to a multiple of the number
    of languages in that class. Texts are sampled by hash and deduplicated per language. Rows with
    no language or no letters are excluded. ``penalty`` is the SVM cost of a margin violation (C).
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    sample = _sample_training_data(with_session_defaults(docs), texts_per_side)
    family_by_lang = {
        lang: family for family, members in families.items() for lang in members
    }
    langs_by_family: dict[str, tuple[str, ...]] = {}
    for lang in sorted(row.lang for row in sample.select("lang").distinct().collect()):
        family = family_by_lang.get(lang, lang)
        langs_by_family[family] = (*langs_by_family.get(family, ()), lang)

    pairs = [
        pair
        for members in langs_by_family.values()
        for pair in combinations(members, 2)
    ]
    problems = [
        *_build_one_vs_rest_problems(langs_by_family),
        *(((pos,), (neg,)) for pos, neg in pairs),
    ]
    return LanguageModel(
        langs_by_family, _fit_svms(sample, problems, texts_per_side, penalty)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``family``, and a margin-based confidence ``score`` from 0 to 1.

    Predictions use the full text and ignore ids, duplicate rows and other columns. The result is
    ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties resolve to the first language in code point order. Empty input gives empty output.
    """
    is_letter = batches.code_point_table("utf8_is_alpha")

    @F.arrow_udf("family string, lang_pred string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        predictions = [
            model.predict(compute_ngram_profiles(chunk, is_letter))
            for chunk in _split_into_chunks(texts)
        ]
        return pa.concat_arrays(predictions)

    classified = pack_columns(docs, found=classify(text_or_empty())).select(
        "row", "found.*"
    )
    return unpack_columns(classified, "lang_pred", "score", "family")


def compute_ngram_profiles(texts: pa.Array, is_letter: np.ndarray) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed n-gram relative frequencies.

    Letters are lowercased, and each run of non-letters collapses to a single space. A text without
    letters yields a zero vector.
    """
    padded = pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    code_points, offsets = batches.code_points(padded)
    letter_mask = is_letter.take(code_points)
    keep_mask = letter_mask | np.roll(letter_mask, 1)
    keep_mask[offsets[:-1]] = True
    symbols = np.where(letter_mask, code_points, ord(" "))[keep_mask]
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _BUCKET_BITS, np.diff(offsets)
    )[keep_mask]

    num_bins = len(texts) << _BUCKET_BITS
    counts = np.zeros(num_bins, np.float32)
    hashes = np.zeros(len(symbols) + 1, np.uint32)
    for shift in range(LONGEST_NGRAM):
        hashes = (hashes[:-1] + symbols[shift:]) * _HASH_MULTIPLIER
        valid_mask = (
            row_offsets[shift:] == row_offsets[: len(hashes)]
            if shift
            else letter_mask[keep_mask]
        )
        buckets = hashes >> (32 - _BUCKET_BITS)
        counts += np.bincount(
            (row_offsets[shift:] | buckets)[valid_mask], minlength=num_bins
        )
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a hinge-loss linear SVM without an intercept and return its weights.

    Follows Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM"
    (ICML 2008). Assumes unit-length feature vectors and labels of +1 or -1.
    """
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(200):
        prev_duals = duals.copy()
        for row in rng.permutation(len(labels)):
            dual = min(
                max(duals[row] + 1 - labels[row] * (weights @ features[row]), 0),
                penalty,
            )
            if dual != duals[row]:
                weights += np.float32((dual - duals[row]) * labels[row]) * features[row]
                duals[row] = dual
        if np.abs(duals - prev_duals).max() < 0.01:
            break
    return weights


def _build_one_vs_rest_problems(
    families: Mapping[str, tuple[str, ...]],
) -> list[BinaryProblem]:
    """Build a one-vs-rest problem for each family, or none if there is only one family."""
    all_langs = [lang for members in families.values() for lang in members]
    negatives = {
        pos: tuple(lang for lang in all_langs if lang not in pos)
        for pos in families.values()
    }
    return [(pos, neg) for pos, neg in negatives.items() if neg]


def _sample_training_data(docs: DataFrame, max_per_language: int) -> DataFrame:
    """Return the profile and ``rank`` of up to ``max_per_language`` distinct texts per language.

    Unlike raw texts, profiles have a fixed size, which bounds memory use during training.
    """
    is_letter = batches.code_point_table("utf8_is_alpha")

    @F.arrow_udf("binary")
    def compute_profiles(texts: pa.Array) -> pa.Array:
        profile_chunks = (
            np.float16(compute_ngram_profiles(chunk, is_letter))
            for chunk in _split_into_chunks(texts)
        )
        return pa.array(
            [row.tobytes() for chunk in profile_chunks for row in chunk], pa.binary()
        )

    valid_docs = docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    valid_docs = valid_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    hashed = valid_docs.withColumn("draw", F.xxhash64("text"))
    counts = materialize(
        hashed.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts"))
    )
    if counts.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    # Downsample each language first so that a dominant one does not skew the shuffle.
    is_sampled = (
        F.pmod("draw", F.lit(2**40)) / 2**40 * F.col("texts") < 1.25 * max_per_language
    )
    sampled = hashed.join(F.broadcast(counts), "lang").filter(is_sampled)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    profiled = sampled.select("lang", "draw", compute_profiles("text").alias("profile"))
    ranked = profiled.dropDuplicates(["lang", "draw"]).select(
        "lang", "profile", rank.alias("rank")
    )
    return materialize(ranked.filter(F.col("rank") <= max_per_language))


def _fit_svms(
    sample: DataFrame,
    problems: Sequence[BinaryProblem],
    texts_per_side: int,
    penalty: float,
) -> dict[BinaryProblem, np.ndarray]:
    assignments = [
        {
            "contest": problem_id,
            "lang": lang,
            "sign": label,
            "quota": ceil(texts_per_side / len(langs)),
        }
        for problem_id, problem in enumerate(problems)
        for label, langs in zip((1, -1), problem)
        for lang in langs
    ]
    if not assignments:
        return {}

    def fit(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("lang", "ascending"), ("rank", "ascending")])
        flat_profiles = np.frombuffer(
            b"".join(examples["profile"].to_pylist()), np.float16
        )
        profiles = np.float32(flat_profiles.reshape(len(examples), -1))
        weights = fit_linear_svm(profiles, examples["sign"].to_numpy(), penalty)
        return pa.table(
            {"contest": examples["contest"][:1], "weights": [weights.tobytes()]}
        )

    assignments_df = F.broadcast(
        sample.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
    )
    labeled = sample.join(assignments_df, "lang").filter("rank <= quota")
    fitted = (
        labeled.groupBy("contest")
        .applyInArrow(fit, "contest long, weights binary")
        .collect()
    )
    return {
        problems[row.contest]: np.frombuffer(row.weights, np.float32) for row in fitted
    }


def _split_into_chunks(texts: pa.Array) -> list[pa.Array]:
    """Split texts into chunks to limit the memory used by their dense profiles."""
    return [
        texts[start : start + _ROWS_PER_CHUNK]
        for start in range(0, len(texts), _ROWS_PER_CHUNK)
    ]
