"""Dense feature extraction for toxicity classification, vectorized over Arrow batches of texts."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricelake.llm import batches

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    *("you", "your", "yours", "yourself", "you're", "u", "ur"),
    *("du", "dich", "dir", "dein", "deine", "euch"),
    *("tu", "te", "toi", "ton", "ta", "vous", "votre"),
    *("tú", "ti", "usted", "ustedes", "vosotros"),
)
# Leetspeak substitutions used to evade word filters.
LOOKALIKES = {"a": "4@", "e": "3", "i": "1!", "o": "0", "s": "5$", "t": "7"}
# Minimum evidence (log likelihood ratio) for a term to belong to each of four nested lexicon tiers.
LEXICON_TIERS = {"faint": 1.0, "weak": 3.0, "firm": 6.0, "sure": 15.0}

STEM_LETTERS = 5
NEARBY_WORDS = 4

_EDGE_PUNCTUATION = string.punctuation + "¡¿«»“”‘’…"
_OBFUSCATED_PATTERN = r"\pL[0-9@$!*._]+\pL"

FEATURES = (
    *(f"{tier}_{kind}" for tier in LEXICON_TIERS for kind in ("density", "terms")),
    "strongest_evidence",
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "words",
)


class Tokens(NamedTuple):
    """Dictionary-encoded tokens: the distinct values, and each occurrence's code and row index."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize texts on whitespace. Texts must not be null."""
        token_lists = pc.utf8_split_whitespace(texts)
        is_non_empty = pc.not_equal(token_lists.flatten(), "")
        encoded = token_lists.flatten().filter(is_non_empty).dictionary_encode()
        row_indices = token_lists.value_parent_indices().filter(is_non_empty)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), row_indices.to_numpy()
        )

    def terms(self) -> tuple[pa.Array, pa.Array]:
        """Return each distinct token's normalized form and its stem, which covers inflections."""
        words = pc.utf8_trim(pc.utf8_lower(self.distinct), _EDGE_PUNCTUATION)
        for letter, substitutes in LOOKALIKES.items():
            for substitute in substitutes:
                words = pc.replace_substring(words, substitute, letter)
        stems = pc.utf8_slice_codeunits(words, 0, STEM_LETTERS)
        return words, pc.binary_join_element_wise(stems, "", "-")


class Lexicon(NamedTuple):
    """Terms and their document frequencies in the toxic and clean training texts."""

    terms: pa.Array
    toxic_texts: np.ndarray
    clean_texts: np.ndarray
    toxic_share: float

    def evidence(self, terms: pa.Array) -> np.ndarray:
        """Return the log likelihood ratio that each term is abusive, or -inf for unknown terms."""
        clean_weight, toxic_weight = evidence_per_text(self.toxic_share)
        term_evidence = np.append(
            self.toxic_texts * toxic_weight + self.clean_texts * clean_weight, -np.inf
        )
        return term_evidence[pc.index_in(terms, self.terms).fill_null(-1).to_numpy()]


def evidence_per_text(toxic_share: float, lift: float = 100.0) -> tuple[float, float]:
    """Return the log likelihood ratios that one clean and one toxic text contribute to a term.

    Assumes an abusive term multiplies the odds of a text being toxic by ``lift``.
    """
    clean_weight = -np.log1p(toxic_share * (lift - 1))
    return float(clean_weight), float(clean_weight + np.log(lift))


def distinct_terms(texts: pa.Array) -> pa.Array:
    """Return the list of distinct words and stems for each text."""
    tokens = Tokens.of(texts)
    terms = pa.concat_arrays(tokens.terms()).dictionary_encode()
    codes = terms.indices.to_numpy().reshape(2, -1)[:, tokens.codes]
    row_indices, codes = _distinct_pairs(np.tile(tokens.owners, 2), codes.ravel())
    offsets = batches.lengths_to_offsets(np.bincount(row_indices, minlength=len(texts)))
    return pa.ListArray.from_arrays(offsets, terms.dictionary.take(codes))


def extract_dense_features(
    texts: pa.Array, lexicon: Lexicon, training_labels: pa.Array
) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text.

    ``training_labels`` holds the label of each text used to build the lexicon, and null for other
    texts. A training text's own contribution is subtracted (leave-one-out) to avoid target leakage.
    """
    tokens = Tokens.of(texts)
    row_indices, codes = tokens.owners, tokens.codes

    def count_per_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts))

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return count_per_text(row_indices, vocab_values.to_numpy(False)[codes])

    words, stems = tokens.terms()
    self_contribution = (
        pa.array(evidence_per_text(lexicon.toxic_share))
        .take(training_labels)
        .fill_null(0)
        .to_numpy()
    )
    evidence = (
        np.maximum(lexicon.evidence(words), lexicon.evidence(stems))[codes]
        - self_contribution[row_indices]
    )
    token_counts = np.maximum(count_per_text(row_indices), 1)

    features = {
        "words": count_per_text(row_indices),
        "strongest_evidence": np.zeros(len(texts)),
    }
    np.maximum.at(features["strongest_evidence"], row_indices, evidence)
    for tier, min_evidence in LEXICON_TIERS.items():
        in_tier = evidence >= min_evidence
        features[f"{tier}_density"] = (
            count_per_text(row_indices[in_tier]) / token_counts
        )
        features[f"{tier}_terms"] = count_per_text(
            _distinct_pairs(row_indices[in_tier], codes[in_tier])[0]
        )

    is_second_person = pc.is_in(words, pa.array(SECOND_PERSON)).to_numpy(False)[codes]
    is_targeted_abuse = (evidence >= LEXICON_TIERS["firm"]) & _is_near(
        is_second_person, row_indices
    )
    char_counts = sum_per_text(pc.utf8_length(tokens.distinct))
    trimmed_char_counts = sum_per_text(pc.utf8_length(words))
    features |= {
        "second_person_rate": count_per_text(row_indices[is_second_person])
        / token_counts,
        "second_person_proximity": count_per_text(row_indices[is_targeted_abuse])
        / token_counts,
        "capital_rate": sum_per_text(pc.utf8_is_upper(tokens.distinct)) / token_counts,
        "punctuation_rate": (char_counts - trimmed_char_counts)
        / np.maximum(char_counts, 1),
        "exclamation_rate": sum_per_text(pc.count_substring(tokens.distinct, "!"))
        / token_counts,
        "obfuscation_rate": sum_per_text(
            pc.match_substring_regex(tokens.distinct, _OBFUSCATED_PATTERN)
        )
        / token_counts,
    }
    return np.column_stack([features[name] for name in FEATURES])


def _distinct_pairs(
    row_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(row_indices.astype(np.int64) << 32 | codes)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 2**32)


def _is_near(is_flagged: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return whether each token has a flagged neighbour within ``NEARBY_WORDS`` in its text."""
    is_near = np.zeros_like(is_flagged)
    for offset in range(1, NEARBY_WORDS + 1):
        same_text = row_indices[offset:] == row_indices[:-offset]
        is_near[offset:] |= is_flagged[:-offset] & same_text
        is_near[:-offset] |= is_flagged[offset:] & same_text
    return is_near
