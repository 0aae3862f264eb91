"""Exact substring deduplication across documents, using super-k-mer partitioning.

A *window* is a sequence of consecutive words. Its *minimiser* is the smallest hash of the shorter
n-grams inside it, so equal windows have equal minimisers. A run of consecutive windows with the
same minimiser forms a *super-k-mer*, which is shuffled to that minimiser's bucket as one packed
string. Each bucket unpacks its windows and sorts them by their words to find exact duplicates.

Packed strings overlap and would total over three times the corpus size. Minimisers are therefore
counted first, and a super-k-mer is only shuffled if another document shares its minimiser.

Skewed buckets are salted into slices that are sorted in separate tasks. Each slice deduplicates
locally and emits the earliest document for every window. These candidates (the ``finalist`` column)
are then compared across slices by SHA-256 digest.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm import batches
from pricelake.llm.frames import (
    compute_once,
    pack_columns,
    with_session_defaults,
    unpack_columns,
)
from pricelake.runtime import materialize

# The digest distinguishes different texts with the same id.
_DOCUMENT_KEY = ["doc_id", "digest"]
_LOCATION_SCHEMA = "doc_id long, digest long, start int"
# Caps the size of a packed string in periodic text, where the minimiser never changes.
_MAX_RUN_WINDOWS = 1_024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Batches = Iterator[pa.RecordBatch]


def remove_repeated_passages(
    docs_df: DataFrame,
    window_words: int = 50,
    minimiser_words: int = 12,
    slice_strings: int = 256,
) -> DataFrame:
    """Remove from ``text`` every window that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_words``, counted before removal, and ``n_removed``. Windows are matched on the original
    input, and words are compared byte for byte. Remaining words keep their trailing whitespace, and
    a text with nothing to remove, including a null text, is unchanged.

    Only a match with a smaller id causes removal, so repeats within a text, duplicate rows and
    other texts with the same id are preserved. Rows with a null id are excluded from matching.
    Empty input gives an empty result. ``minimiser_words`` and ``slice_strings`` affect performance
    only, never the result.
    """
    spans_df = find_repeated_spans(
        docs_df, window_words, minimiser_words, slice_strings
    )
    span = F.array("start", "end")
    doc_spans_df = spans_df.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_set(span).alias("spans")
    )

    @F.arrow_udf("rest binary, n_words long, n_removed long")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"rest": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
        )
        return pa.array(
            list(map(_remove_spans, texts.to_pylist(), span_lists.to_pylist())),
            result_type,
        )

    joined_df = pack_columns(docs_df, **_document_key_columns()).join(
        doc_spans_df, _DOCUMENT_KEY, "left"
    )
    result_df = joined_df.withColumn(
        "cut", compute_once(remove_spans_udf(_to_utf8("row.text"), "spans"))
    )
    text = F.coalesce(F.col("cut.rest").cast("string"), "row.text").alias("text")
    return unpack_columns(
        result_df.select("row", text, "cut.*"), "text", "n_words", "n_removed"
    )


def find_repeated_spans(
    docs_df: DataFrame,
    window_words: int = 50,
    minimiser_words: int = 12,
    slice_strings: int = 256,
) -> DataFrame:
    """Return the word spans to remove, from ``start`` to ``end`` (exclusive). Spans may overlap.

    Spans are keyed by ``doc_id`` and ``digest``, the ``xxhash64`` of the text.
    """
    if not 1 <= minimiser_words <= window_words:
        raise ValueError("minimiser_words must be from 1 to window_words")
    key_cols = [column.alias(name) for name, column in _document_key_columns().items()]
    texts_df = (
        with_session_defaults(docs_df)
        .select(*key_cols, _to_utf8("text").alias("text"))
        .filter("doc_id is not null")
    )
    runs_df = materialize(
        texts_df.mapInArrow(
            partial(_locate_runs, window_words, minimiser_words),
            f"{_LOCATION_SCHEMA}, windows int, minimiser long",
        )
    )

    matched_docs_df = texts_df.join(
        _find_shared_runs(runs_df, slice_strings), _DOCUMENT_KEY
    ).dropDuplicates(_DOCUMENT_KEY)
    packed_runs_df = matched_docs_df.mapInArrow(
        partial(_pack_runs, window_words),
        f"{_LOCATION_SCHEMA}, bucket long, sliced boolean, words binary",
    )
    buckets_df = packed_runs_df.repartition("bucket").sortWithinPartitions("bucket")
    bucket_results_df = materialize(
        buckets_df.mapInArrow(
            partial(_find_bucket_duplicates, window_words),
            f"{_LOCATION_SCHEMA}, end int, finalist binary",
        )
    )

    candidates_df = bucket_results_df.filter("finalist is not null")
    earliest_df = materialize(
        candidates_df.groupBy("finalist").agg(F.min("doc_id").alias("winner"))
    )
    cross_slice_duplicates_df = (
        candidates_df.join(earliest_df, "finalist")
        .filter("doc_id > winner")
        .drop("winner")
    )
    return (
        bucket_results_df.filter("finalist is null")
        .unionByName(cross_slice_duplicates_df)
        .drop("finalist")
    )


def _document_key_columns() -> dict[str, Column]:
    return {"doc_id": F.col("doc_id").cast("long"), "digest": F.xxhash64("text")}


def _to_utf8(text: str) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def _find_shared_runs(runs_df: DataFrame, slice_strings: int) -> DataFrame:
    """Collect each document's ``runs`` whose minimiser occurs in another document, with buckets."""
    minimiser_stats_df = runs_df.groupBy("minimiser").agg(
        F.ceil(F.count("*") / slice_strings).alias("slices"),
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
    )
    shared_runs_df = runs_df.join(
        materialize(minimiser_stats_df.filter("shared").drop("shared")), "minimiser"
    )
    salt = F.pmod(F.xxhash64(*_DOCUMENT_KEY, "start"), "slices")
    bucket = F.xxhash64("minimiser", salt).alias("bucket")
    run = F.struct("start", "windows", bucket, (F.col("slices") > 1).alias("sliced"))
    return shared_runs_df.groupBy(*_DOCUMENT_KEY).agg(F.collect_set(run).alias("runs"))


def _locate_runs(
    window_words: int, minimiser_words: int, documents: Batches
) -> Batches:
    """Emit one row per super-k-mer with its start position, window count and minimiser."""
    for batch in documents:
        words, offsets = _split_words(batch["text"])
        minimisers = _sliding_minimum(
            _phrase_hashes(words, minimiser_words), window_words - minimiser_words + 1
        )
        row_indices, starts = _enumerate_windows(offsets, window_words)
        minimisers = minimisers[offsets[row_indices] + starts].view(np.int64)
        is_new_minimiser = minimisers != np.roll(minimisers, 1)
        run_starts = np.flatnonzero(is_new_minimiser | (starts % _MAX_RUN_WINDOWS == 0))
        yield _build_location_batch(
            batch,
            row_indices[run_starts],
            starts[run_starts],
            windows=np.int32(np.diff(run_starts, append=len(starts))),
            minimiser=minimisers[run_starts],
        )


def _pack_runs(window_words: int, documents: Batches) -> Batches:
    """Emit one row per super-k-mer in ``runs``, with its words joined by single spaces."""
    for batch in documents:
        words, offsets = _split_words(batch["text"])
        runs = batch["runs"].flatten()
        row_indices = batch["runs"].value_parent_indices().to_numpy()
        starts = runs.field("start").to_numpy()
        lengths = runs.field("windows").to_numpy() + window_words - 1
        word_indices = np.repeat(
            offsets[row_indices] + starts, lengths
        ) + batches.positions_in_runs(lengths)
        word_lists = pa.LargeListArray.from_arrays(
            batches.lengths_to_offsets(lengths), words.take(word_indices)
        )
        yield _build_location_batch(
            batch,
            row_indices,
            starts,
            bucket=runs.field("bucket"),
            sliced=runs.field("sliced"),
            words=pc.binary_join(word_lists, b" "),
        )


def _find_bucket_duplicates(window_words: int, strings: Batches) -> Batches:
    """Emit spans that duplicate an earlier document, plus candidates for cross-slice comparison."""
    for batch in batches.rebatch_by_key(strings, "bucket"):
        words, offsets = _split_words(batch["words"])
        row_indices, positions = _enumerate_windows(offsets, window_words)
        window_offsets = offsets[row_indices] + positions
        starts = batch["start"].to_numpy()[row_indices] + positions
        is_duplicate = _has_earlier_duplicate(
            words, window_offsets, window_words, batch["doc_id"].to_numpy()[row_indices]
        )

        extends_span = is_duplicate & np.roll(is_duplicate, 1) & (positions > 0)
        is_start = is_duplicate & ~extends_span
        is_end = is_duplicate & ~np.roll(extends_span, -1)
        ends = np.int32(starts + window_words)
        null_digests = pa.nulls(is_start.sum(), pa.binary())
        yield _build_location_batch(
            batch,
            row_indices[is_start],
            starts[is_start],
            end=ends[is_end],
            finalist=null_digests,
        )

        is_candidate = ~is_duplicate & batch["sliced"].to_numpy(False)[row_indices]
        if is_candidate.any():
            digests = _window_digests(words, window_offsets[is_candidate], window_words)
            yield _build_location_batch(
                batch,
                row_indices[is_candidate],
                starts[is_candidate],
                end=ends[is_candidate],
                finalist=digests,
            )


def _has_earlier_duplicate(
    words: pa.Array, window_offsets: np.ndarray, window_words: int, doc_ids: np.ndarray
) -> np.ndarray:
    """Flag windows that also occur under a smaller id, by sorting on dictionary-encoded words."""
    codes = words.dictionary_encode().indices.to_numpy()
    codes = codes.astype(np.min_scalar_type(codes.max()))
    windows = sliding_window_view(codes, window_words)[window_offsets]
    windows = windows.view(f"S{window_words * codes.itemsize}").ravel()
    id_order = np.argsort(doc_ids, kind="stable")
    _, first_indices, group_indices = np.unique(
        windows[id_order], return_index=True, return_inverse=True
    )
    is_duplicate = np.empty(len(windows), bool)
    is_duplicate[id_order] = (
        doc_ids[id_order] > doc_ids[id_order][first_indices][group_indices]
    )
    return is_duplicate


def _window_digests(
    words: pa.Array, window_offsets: np.ndarray, window_words: int
) -> pa.Array:
    data, byte_offsets = batches.flatten_bytes(
        pc.binary_join_element_wise(words, b"", b" ")
    )
    text = data.tobytes()
    starts = byte_offsets[window_offsets]
    ends = byte_offsets[window_offsets + window_words]
    return pa.array(
        [hashlib.sha256(text[start:end]).digest() for start, end in zip(starts, ends)]
    )


def _remove_spans(
    text: bytes, spans: list[list[int]] | None
) -> tuple[bytes | None, int, int]:
    """Return the remaining text (None if unchanged), original word count and removed word count."""
    if not spans:
        return None, len(text.split()), 0
    data = np.frombuffer(text, np.uint8)
    word_starts = _word_boundaries(_is_in_word(data))[::2]
    is_removed = np.zeros(len(word_starts), bool)
    for start, end in spans:
        is_removed[start:end] = True
    # Whitespace belongs to the preceding word; leading whitespace belongs to the first word.
    widths = np.diff(word_starts[1:], prepend=0, append=len(data))
    return (
        data[np.repeat(~is_removed, widths)].tobytes(),
        len(is_removed),
        int(is_removed.sum()),
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split binary texts into a flat array of words and each text's offset into that array."""
    data, text_offsets = batches.flatten_bytes(
        pc.binary_join_element_wise(texts, b"", b" ")
    )
    in_word = _is_in_word(data)
    starts, ends = _word_boundaries(in_word).reshape(-1, 2).T
    words = batches.unflatten_bytes(
        data[in_word], batches.lengths_to_offsets(ends - starts)
    )
    return words.cast(pa.binary()), np.searchsorted(starts, text_offsets)


def _is_in_word(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def _word_boundaries(in_word: np.ndarray) -> np.ndarray:
    """Return the start and end offsets of each word, interleaved."""
    return np.flatnonzero(np.diff(in_word, prepend=False, append=False))


def _enumerate_windows(
    offsets: np.ndarray, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's row index and its starting word position within that row's text."""
    window_counts = np.maximum(np.diff(offsets) - window_words + 1, 0)
    return np.repeat(
        np.arange(len(window_counts)), window_counts
    ), batches.positions_in_runs(window_counts)


def _phrase_hashes(words: pa.Array, phrase_words: int) -> np.ndarray:
    encoded = words.dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    word_hashes = vocab_hashes[encoded.indices.to_numpy()]
    hashes = np.zeros(max(len(words) - phrase_words + 1, 0), np.uint64)
    for offset in range(phrase_words):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _build_location_batch(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    **columns: np.ndarray | pa.Array,
) -> pa.RecordBatch:
    key_cols = {name: batch[name].take(row_indices) for name in _DOCUMENT_KEY}
    return pa.record_batch({**key_cols, "start": np.int32(starts), **columns})
