"""End-to-end pipeline tests and checks shared by all corpus queries. Toxic terms are synthetic."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from pricelake.llm import queries
from pricelake.runtime import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
    write_tables,
)
from tests.support import collect_dicts, recorded_plans

NATIVE_QUERIES = [queries.shard_documents, queries.quality_verdicts, queries.source_mix]
OTHER_QUERIES = [
    queries.simhash_groups,
    queries.toxicity_scores,
    queries.token_round_trip,
    queries.nearest_neighbours,
    queries.repeated_passages,
    queries.document_languages,
    corpus_pipeline.run,
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 80) for doc_id in range(100, 200)}
    toxic = {
        doc_id: generate_text(doc_id, 80) + " you grobnik zarflut"
        for doc_id in range(200, 230)
    }
    unique_text = generate_text("own", 200)
    overlapping = {
        # The toxic document is dropped first, so the clean one that quotes it must stay intact.
        300: f"{generate_text(200, 60)} {generate_text('rest', 200)}",
        301: clean[100].upper(),
        302: f"{generate_text(101, 60)}\n{unique_text}",
        303: generate_text(102, 55),
    }
    texts = clean | toxic | overlapping
    rows = [
        (i, text, "en", f"s{i % 3}", len(text)) for i, text in texts.items()
    ] + EDGE_CASE_DOCUMENTS
    data_dir = write_tables(
        tmp_path, labels=[(i, int(i in toxic)) for i in clean | toxic]
    )

    docs = with_conflicting_columns(
        table(spark, "documents", rows), "size", "score", "n_words"
    )
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert not outputs or docs.columns == list(outputs[0][0])
        docs = materialize(stage(spark, docs, data_dir))
        outputs.append(collect_dicts(docs))
        assert_conflicting_columns_preserved(outputs[-1])
    non_toxic, deduplicated, trimmed, mixed, tokenized = outputs

    def get_generated_ids(stage_rows):
        return {row["doc_id"] for row in stage_rows} & texts.keys()

    assert get_generated_ids(non_toxic) == texts.keys() - toxic.keys()
    assert get_generated_ids(deduplicated) == get_generated_ids(non_toxic) - {301}
    trimmed_by_id = {row["doc_id"]: (row["text"], row["n_chars"]) for row in trimmed}
    expected = clean | {300: overlapping[300], 302: unique_text}
    assert get_generated_ids(trimmed) == expected.keys()
    assert all(
        trimmed_by_id[doc_id] == (text, len(text)) for doc_id, text in expected.items()
    )

    sample_counts = Counter((row["doc_id"], row["text"]) for row in mixed)
    assert sample_counts.keys() <= {(row["doc_id"], row["text"]) for row in trimmed}
    assert all(split_words(text) for _, text in sample_counts)
    assert max(sample_counts.values()) == 3
    assert Counter((row["doc_id"], row["text"]) for row in tokenized) == sample_counts
    ordered = sorted(tokenized, key=lambda row: row["position"])
    assert [row["position"] for row in ordered] == list(range(len(mixed)))
    # The first source's sampling weight decays to zero.
    early, late = (
        Counter(row["source"] for row in chunk)
        for chunk in (ordered[:60], ordered[-60:])
    )
    assert early["s0"] > late["s0"]
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"])
        for row in tokenized
    )
    assert {(row["size"], row["score"]) for row in tokenized} == {("size", "score")}


@pytest.mark.parametrize("query", NATIVE_QUERIES + OTHER_QUERIES)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_queries_avoid_python_udfs_and_cross_joins(spark, tmp_path, query):
    with recorded_plans() as plans:
        query(
            spark, write_tables(tmp_path, documents=EDGE_CASE_DOCUMENTS[:9])
        ).collect()
    assert len(plans) > 1
    assert not re.search(
        "Python|Arrow|Pandas|CartesianProduct|NestedLoopJoin", "".join(plans)
    )
