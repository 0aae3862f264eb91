from random import Random

import numpy as np
import pytest
import xxhash

from pricelake.llm import queries, simhash
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_dicts, values


def reference_simhash(text) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_edges(fingerprints, max_distance=3) -> list:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= max_distance
    ]


def reference_simhash_groups(documents) -> list[tuple]:
    hashed = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in documents]
    fingerprints = {bits for _, bits in hashed}
    components = reference_components(fingerprints, brute_force_edges(fingerprints))
    hashed_with_id = [(doc_id, bits) for doc_id, bits in hashed if doc_id is not None]
    return [
        (
            doc_id,
            bits,
            min(
                (i for i, other in hashed_with_id if other in components[bits]),
                default=None,
            ),
        )
        for doc_id, bits in hashed
    ]


def test_simhash_groups_match_brute_force(spark, sample_dir):
    documents = [
        (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, f"{bits:016x}", group_id)
        for doc_id, bits, group_id in reference_simhash_groups(documents)
    ]
    assert values(queries.simhash_groups(spark, sample_dir)) == sorted(expected)


def test_edge_case_rows_are_grouped_by_text_only(odd_docs):
    actual = values(
        simhash.find_near_duplicate_groups(
            with_conflicting_columns(odd_docs, "component_id")
        )
    )
    unsigned = [(doc_id, bits % 2**64, group_id) for doc_id, bits, group_id in actual]
    assert sorted(unsigned, key=str) == sorted(
        reference_simhash_groups(EDGE_CASE_DOCUMENTS), key=str
    )


@pytest.mark.parametrize(
    ("grids", "distance"),
    [
        (simhash.Grids(), 3),
        (simhash.Grids(block_points=16), 3),
        (simhash.Grids(segment_bits=7, axis_groups=5), 4),
        (simhash.Grids(), 0),
    ],
)
def test_spanning_edges_preserve_components_in_dense_cells_and_chains(
    spark, tiny_batches, grids, distance
):
    rng = Random(5)

    def flip_bits(bits, num_flips):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))

    centre, chain = rng.getrandbits(64), [2**64 - 1]
    for _ in range(150):
        chain.append(flip_bits(chain[-1], rng.randint(2, 5)))
    fingerprints = {
        0,
        7,
        *chain,
        *(flip_bits(centre, rng.randint(2, 4)) for _ in range(200)),
    }
    signed = np.array(list(fingerprints), np.uint64).view(np.int64)
    df = table(spark, "fingerprint long", zip(signed.tolist()))

    signed_edges = values(simhash.find_spanning_edges(df, distance, grids))
    edges = [(src % 2**64, dst % 2**64) for src, dst in signed_edges]
    expected = reference_components(
        fingerprints, brute_force_edges(fingerprints, distance)
    )
    assert reference_components(fingerprints, edges) == expected


def test_embed_counts_set_bits_per_segment(spark):
    point = simhash.Grids(segment_bits=4).embed("bits")
    df = table(spark, "bits long", [(0xA08F,), (-(2**63),)])
    assert values(df.select(point.alias("point"))) == [(0x301F,), (1 << 60,)]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 3000)
    short_text = generate_text(2, 80)
    rows = [
        (None, long_text),
        (7, long_text.upper()),
        (4, long_text + " more"),
        *[(5, short_text, "b"), (5, short_text, "a"), (5, short_text, "a")],
        (5, "unrelated"),
        (None, "without an id"),
        *[(9, None), (8, "")],
    ]
    deduplicated = collect_dicts(
        simhash.drop_near_duplicates(
            with_conflicting_columns(table(spark, "documents", rows))
        )
    )
    assert_conflicting_columns_preserved(deduplicated)
    assert len(deduplicated) == 5
    assert {(row["doc_id"], row["text"], row["lang"]) for row in deduplicated} == {
        (4, long_text + " more", None),
        (5, short_text, "a"),
        (5, "unrelated", None),
        (None, "without an id", None),
        (8, "", None),
    }


def test_grid_count_scales_with_corpus_size():
    sizes = [0, 10**6, 10**9, 3 * 10**10]
    assert [len(simhash.Grids().sized_for(size, 3).masks(3)) for size in sizes] == [
        20,
        20,
        35,
        56,
    ]


def test_masks_rejects_too_few_axis_groups_for_distance():
    with pytest.raises(ValueError, match="less than axis_groups"):
        simhash.Grids(axis_groups=3).masks(3)
