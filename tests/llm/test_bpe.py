from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from pricelake.llm import bpe, queries, recipes
from pricelake.llm.pretokenizer import Pretokenizer
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support import collect_dicts, explain_plan, values

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TRICKY_CHARACTERS = "'''strevmldS  \n\t\u00a0\u3000\x1c\x85é漢1²Ⅷ!.🪙\u0301"


@pytest.fixture(scope="module")
def ranks():
    return recipes.load_vocabulary()


@pytest.fixture(scope="module")
def encoding(ranks):
    return tiktoken.Encoding(
        "plain", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def pretokenizer():
    return Pretokenizer()


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.text(TRICKY_CHARACTERS) | st.text("'lres "), min_size=1))
def test_pretokenizer_matches_reference_regex(pretokenizer, texts):
    pieces, offsets = pretokenizer.split(pa.array(["skipped", *texts])[1:])
    actual = [
        pieces[start:end].cast(pa.string()).to_pylist()
        for start, end in pairwise(offsets)
    ]
    assert actual == [regex.findall(PRETOKENIZER_PATTERN, text) for text in texts]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text("aaanté漢", min_size=1, max_size=200)
    | st.text("=-.", min_size=1, max_size=200)
)
def test_merge_pairs_matches_tiktoken(ranks, encoding, piece):
    token_ids = np.frombuffer(bpe.merge_pairs(ranks, piece.encode()), np.int32)
    assert token_ids.tolist() == encoding.encode_ordinary(piece)


def test_round_trip_query_matches_tiktoken_without_shuffle(spark, sample_dir, encoding):
    def build_expected_row(doc_id, text, **_):
        token_ids = np.array(encoding.encode_ordinary(text), "<u4")
        return (
            doc_id,
            len(token_ids),
            sha256(token_ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    result = queries.token_round_trip(spark, sample_dir)
    assert "Exchange" not in explain_plan(result)
    assert values(result) == sorted(
        build_expected_row(**row) for row in read_rows(sample_dir, "documents")
    )


def test_edge_cases_and_unicode_scripts_round_trip(
    spark, ranks, encoding, tiny_batches
):
    unicode_text = " ".join(
        f"{chr(code_point)}'s a{chr(code_point)}'t"
        for code_point in range(1, 0xD800, 7)
    )
    rows = [*EDGE_CASE_DOCUMENTS, (60, unicode_text), (61, "<|endoftext|>")]
    docs = with_conflicting_columns(
        table(spark, "documents", rows), "token_ids", "decoded"
    )
    actual = collect_dicts(
        bpe.decode_tokens(bpe.encode_texts(docs, ranks, cached_pieces=4), ranks)
    )
    assert len(actual) == len(rows)
    assert_conflicting_columns_preserved(actual)
    for row in actual:
        text, token_bounds = row["text"] or "", pairwise([*row["token_offsets"], None])
        assert row["token_ids"] == encoding.encode_ordinary(text)
        assert row["decoded"] == text.encode()
        tokens = [row["decoded"][start:end] for start, end in token_bounds]
        assert tokens == encoding.decode_tokens_bytes(row["token_ids"])


def test_token_offsets_support_partial_decoding(spark, ranks):
    encoded = bpe.encode_texts(
        table(spark, "documents", [(1, "one two three four")]), ranks
    )
    passage = bpe.decode_tokens(
        encoded, ranks, bpe.tokens_covering(F.lit(5), F.lit(13))
    )
    assert values(passage, "decoded") == [(b" two three",)]


def test_decode_returns_empty_for_null_and_raises_on_unknown_id(spark, ranks):
    tokens_df = table(spark, "token_ids array<int>", [(None,), ([10**6],)])
    assert values(
        bpe.decode_tokens(tokens_df.filter("token_ids is null"), ranks), "decoded"
    ) == [(b"",)]
    with pytest.raises(PythonException, match="IndexError"):
        bpe.decode_tokens(tokens_df, ranks).collect()


def test_vocabulary_must_cover_all_bytes(odd_docs):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode_texts(odd_docs, {b"a": 0})
