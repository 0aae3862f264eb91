"""Detect coin ids that refer to the same asset, by shared ticker symbols or similar returns."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.components import find_component_roots
from pricelake.operators.returns import (
    day_numbers,
    dense_matrix,
    return_vectors,
    usd_returns,
)
from pricelake.runtime import broadcast_if_small, checkpoint

MIN_MOVING_DAYS = 30
# LSH false-negative rate for a pair exactly at the threshold. It is lower for more similar pairs.
MISS_PROBABILITY = 0.001
COINS_PER_BUCKET = 128
COINS_PER_BLOCK = 2_048
# Minimum signature length to estimate the angle between two vectors well enough for prefiltering.
MIN_SIGNATURE_BITS = 512
# The prefilter drops a pair whose Hamming distance is this many standard deviations above the
# distance expected at the threshold.
SCREEN_DEVIATIONS = 4


def link_coin_aliases(catalog: DataFrame) -> DataFrame:
    """Group tracked ids into connected components by shared symbol, labeled by the smallest id."""
    listings = (
        catalog.select(F.inline("coins_to_track"))
        .filter("id is not null")
        .selectExpr("id as coin_id", "upper(trim(symbol)) as symbol")
    )
    with_symbol = listings.filter("symbol != ''")
    # Linking each id to its symbol's smallest id gives the same components as linking all pairs.
    hubs = checkpoint(with_symbol.groupBy("symbol").agg(F.min("coin_id").alias("hub")))
    components = find_component_roots(
        with_symbol.join(hubs, "symbol").select("coin_id", "hub")
    )
    member_counts = checkpoint(
        components.groupBy(F.col("root").alias("group_id")).count()
    )
    return (
        listings.select("coin_id")
        .distinct()
        .join(components.withColumnRenamed("node", "coin_id"), "coin_id", "left")
        .selectExpr("coin_id", "coalesce(root, coin_id) as group_id")
        .join(member_counts, "group_id", "left")
        .selectExpr("coin_id", "group_id", "coalesce(count, 0) + 1 as group_size")
    )


def similar_coin_pairs(
    gold: DataFrame,
    threshold: float = 0.9,
    seed: int = 0,
    block_size: int = COINS_PER_BLOCK,
) -> DataFrame:
    """Find coin pairs whose daily USD return vectors have cosine similarity >= ``threshold``.

    Random-hyperplane LSH (Charikar, STOC 2002) gives each coin a signature, whose bands assign it
    to buckets. Only ids and signatures are shuffled to the buckets. Candidate pairs with similar
    signatures are then joined to their vectors to compute the exact similarity. Oversized buckets
    are split into blocks rather than truncated, and each block pair (a tile) is its own task.
    """
    nonzero_returns = usd_returns(gold).filter("log_return != 0")
    vectors = checkpoint(
        return_vectors(nonzero_returns).filter(F.size("vector") >= MIN_MOVING_DAYS)
    )
    days = day_numbers(vectors)
    bits_per_band, band_count = _choose_lsh_params(vectors.count(), threshold)
    signature_bits = 8 * math.ceil(
        max(bits_per_band * band_count, MIN_SIGNATURE_BITS) / 8
    )

    @F.arrow_udf("signature binary, buckets array<bigint>")
    def compute_signatures(batch: pa.Array) -> pa.Array:
        hyperplanes = np.random.default_rng(seed).standard_normal(
            (len(days), signature_bits)
        )
        sign_bits = dense_matrix(batch, days) @ hyperplanes > 0
        fields = list(map(bytes, np.packbits(sign_bits, axis=1))), list(
            _compute_band_buckets(sign_bits, bits_per_band, band_count)
        )
        return pa.StructArray.from_arrays(fields, ["signature", "buckets"])

    def find_tile_candidates(key: tuple, tile: pa.Table) -> pa.Table:
        band, _, low_block, high_block = (part.as_py() for part in key)
        return _find_candidate_pairs(
            tile, threshold, bits_per_band, band, across_blocks=low_block != high_block
        )

    @F.arrow_udf("double")
    def cosine_similarity(vectors_a: pa.Array, vectors_b: pa.Array) -> pa.Array:
        a = dense_matrix(vectors_a, days)
        b = dense_matrix(vectors_b, days)
        return pa.array(
            ((a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))).clip(max=1)
        )

    signatures = checkpoint(
        vectors.withColumn("signed", compute_signatures("vector")).select(
            "coin_id", "signed.*"
        )
    )
    return (
        _assign_tiles(signatures, block_size)
        .groupBy("band", "bucket", "low_block", "high_block")
        .applyInArrow(find_tile_candidates, "one string, other string")
        .selectExpr("least(one, other) as coin_a", "greatest(one, other) as coin_b")
        .join(vectors.toDF("coin_a", "vector_a"), "coin_a")
        .join(vectors.toDF("coin_b", "vector_b"), "coin_b")
        # Exploding a one-element array makes the filter reuse the UDF result, not recompute it.
        .withColumn(
            "similarity", F.explode(F.array(cosine_similarity("vector_a", "vector_b")))
        )
        .filter(F.col("similarity") >= threshold)
        .select("coin_a", "coin_b", "similarity")
    )


def _choose_lsh_params(coin_count: int, threshold: float) -> tuple[int, int]:
    """Choose enough bits per band to keep buckets small, and enough bands to keep recall high."""
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must lie between 0 and 1, not {threshold}")
    bits_per_band = max(3, (coin_count // COINS_PER_BUCKET).bit_length())
    collision_prob = (1 - math.acos(threshold) / math.pi) ** bits_per_band
    return bits_per_band, math.ceil(
        math.log(MISS_PROBABILITY) / math.log1p(-collision_prob)
    )


def _assign_tiles(signatures: DataFrame, block_size: int) -> DataFrame:
    """Assign each coin to its bucket in every band and replicate it to each tile of its block."""
    bucketed = signatures.select(
        "coin_id", "signature", F.posexplode("buckets").alias("band", "bucket")
    )
    oversized_buckets = (
        bucketed.groupBy("band", "bucket")
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    return (
        bucketed.join(
            broadcast_if_small(checkpoint(oversized_buckets)),
            ["band", "bucket"],
            "left",
        )
        .fillna(1, "blocks")
        .selectExpr(
            "*",
            "pmod(xxhash64(coin_id), blocks) as block",
            "explode(sequence(0, blocks - 1)) as partner",
        )
        .withColumn("low_block", F.least("block", "partner"))
        .withColumn("high_block", F.greatest("block", "partner"))
        .drop("blocks", "partner")
    )


def _compute_band_buckets(
    sign_bits: np.ndarray, bits_per_band: int, band_count: int
) -> np.ndarray:
    """Return each row's bucket id in each of the first ``band_count`` bands."""
    return sign_bits[:, : band_count * bits_per_band].reshape(
        len(sign_bits), band_count, bits_per_band
    ) @ (1 << np.arange(bits_per_band))


def _find_candidate_pairs(
    tile: pa.Table, threshold: float, bits_per_band: int, band: int, across_blocks: bool
) -> pa.Table:
    packed = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8)
    sign_bits = np.unpackbits(packed).reshape(len(tile), -1)
    signature_bits = sign_bits.shape[1]
    mismatch_prob = math.acos(threshold) / math.pi
    max_hamming = signature_bits * mismatch_prob + SCREEN_DEVIATIONS * math.sqrt(
        signature_bits * mismatch_prob * (1 - mismatch_prob)
    )
    signs = np.float32(sign_bits) * 2 - 1
    left_idx, right_idx = np.nonzero(
        np.triu(signs @ signs.T >= signature_bits - 2 * max_hamming, k=1)
    )

    # To avoid duplicates, emit a pair only from its two blocks' tile, in its first matching band.
    blocks = tile["block"].to_numpy()
    emit_mask = (blocks[left_idx] != blocks[right_idx]) == across_blocks
    for earlier_buckets in _compute_band_buckets(sign_bits, bits_per_band, band).T:
        emit_mask &= earlier_buckets[left_idx] != earlier_buckets[right_idx]
    ids = tile["coin_id"]
    return pa.table(
        {"one": ids.take(left_idx[emit_mask]), "other": ids.take(right_idx[emit_mask])}
    )
