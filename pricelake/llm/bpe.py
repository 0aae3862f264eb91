"""Byte-level BPE encoding and decoding with a given vocabulary, without any shuffle.

The vectorised ``Pretokenizer`` splits each batch of texts into pieces. BPE merges run only on the
distinct pieces, backed by a per-task cache, and the resulting tokens are then reassembled for each
text.
"""

import base64
import heapq
from array import array
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm import batches
from pricelake.llm.frames import pack_columns, with_session_defaults, unpack_columns
from pricelake.llm.pretokenizer import Pretokenizer
from pricelake.llm.words import text_or_empty

# A token's rank is both its id and its merge priority.
Ranks = Mapping[bytes, int]

_LONGEST_CACHED_PIECE = 64
_OUTPUT_TYPES = {
    "token_ids": "array<int>",
    "token_offsets": "array<int>",
    "packed_ids": "binary",
    "decoded": "binary",
}


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, where each line holds a base64-encoded token and its rank."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def encode_texts(
    docs: DataFrame,
    ranks: Ranks,
    outputs: Sequence[str] = ("token_ids", "token_offsets"),
    cached_pieces: int = 2**18,
) -> DataFrame:
    """Tokenize each text and add the columns listed in ``outputs``:

    - ``token_ids`` and ``token_offsets``: each token's id and UTF-8 byte offset in the text.
    - ``packed_ids``: the ids as little-endian 32-bit integers, the format data loaders read.
    - ``decoded``: the same result as ``decode_tokens``, without a second Python process.

    Special tokens are not supported and are encoded as ordinary text. Null or empty text yields no
    tokens. Each row is encoded independently and in full, regardless of ids, duplicate rows or
    other columns. Empty input gives empty output. ``cached_pieces`` limits the per-task cache size.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    vocabulary = docs.sparkSession.sparkContext.broadcast(dict(ranks))
    pretokenizer = Pretokenizer()

    @F.arrow_udf(", ".join(f"{name} {_OUTPUT_TYPES[name]}" for name in outputs))
    def encode(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merge = _with_cache(partial(merge_pairs, vocabulary.value), cached_pieces)
        tokens = _tokens_by_id(vocabulary.value)
        builders = {
            "token_ids": lambda id_lists: id_lists,
            "token_offsets": partial(_token_offsets, tokens),
            "packed_ids": _pack_ids,
            "decoded": partial(_decode_batch, tokens),
        }
        for texts in text_batches:
            id_lists = _encode_batch(*pretokenizer.split(texts), merge)
            yield pa.StructArray.from_arrays(
                [builders[name](id_lists) for name in outputs], outputs
            )

    encoded = pack_columns(docs, tokens=encode(text_or_empty())).select(
        "row", "tokens.*"
    )
    return unpack_columns(encoded, *outputs)


def decode_tokens(
    df: DataFrame, ranks: Ranks, ids: Column | str = "token_ids"
) -> DataFrame:
    """Decode the ``ids`` array into a binary ``decoded`` column, which is empty for a null array.

    The output is binary because a token sequence can end in the middle of a character. A null or
    out-of-vocabulary id fails the job.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(_tokens_by_id(ranks))

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode_batch(vocabulary.value, id_lists)

    return with_session_defaults(df).withColumn("decoded", decode(ids))


def tokens_covering(start: Column, end: Column) -> Column:
    """Return the ids of tokens overlapping byte range ``[start, end)``, for decoding a passage."""

    def overlaps(_: Column, index: Column) -> Column:
        ends_after_start = F.coalesce(
            F.get("token_offsets", index + 1) > start, F.lit(True)
        )
        return ends_after_start & (F.get("token_offsets", index) < end)

    return F.filter("token_ids", overlaps)


def merge_pairs(ranks: Ranks, piece: bytes) -> bytes:
    """Apply BPE merges to one piece and return its token ids, packed as 32-bit integers.

    Starting from single bytes, repeatedly merge the adjacent pair with the lowest rank, leftmost
    first. A heap keeps this fast for pieces of any length.
    """
    get_rank, size = ranks.get, len(piece)
    if piece in ranks:
        return array("i", [ranks[piece]]).tobytes()
    # Linked list indexed by segment start: its end (0 once merged) and the previous segment's start.
    ends = list(range(1, size + 1))
    previous = list(range(-1, size))
    pairs = [(get_rank(piece[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1)]
    heap = sorted([pair for pair in pairs if pair[0] is not None])
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], previous[end] = end, 0, start
        if start and (rank := get_rank(piece[previous[start] : end])) is not None:
            heapq.heappush(heap, (rank, previous[start], start, end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    return array(
        "i", [ranks[piece[start:end]] for start, end in enumerate(ends) if end]
    ).tobytes()


def _with_cache(
    merge: Callable[[bytes], bytes], max_entries: int
) -> Callable[[bytes], bytes]:
    cached_merge = lru_cache(max_entries)(merge)
    return lambda piece: (
        cached_merge(piece) if len(piece) <= _LONGEST_CACHED_PIECE else merge(piece)
    )


def _encode_batch(
    pieces: pa.Array, text_offsets: np.ndarray, merge: Callable[[bytes], bytes]
) -> pa.ListArray:
    distinct = pieces.dictionary_encode()
    merged = pa.array(
        [merge(piece) for piece in distinct.dictionary.to_numpy(False)], pa.binary()
    )
    packed_ids, piece_offsets = batches.flatten_bytes(merged.take(distinct.indices))
    ids = packed_ids.view(np.int32)
    return pa.ListArray.from_arrays(piece_offsets[text_offsets] // ids.itemsize, ids)


def _decode_batch(tokens: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    token_bytes = tokens.take(id_lists.flatten())
    if token_bytes.null_count:
        raise IndexError("a token id is null or not in the vocabulary")
    data, token_offsets = batches.flatten_bytes(token_bytes)
    return batches.unflatten_bytes(data, token_offsets[_list_offsets(id_lists)]).cast(
        pa.binary()
    )


def _token_offsets(tokens: pa.Array, id_lists: pa.ListArray) -> pa.ListArray:
    list_offsets = _list_offsets(id_lists)
    batch_offsets = batches.lengths_to_offsets(
        pc.binary_length(tokens).take(id_lists.flatten()).to_numpy()
    )
    relative_offsets = batch_offsets[:-1] - np.repeat(
        batch_offsets[list_offsets[:-1]], np.diff(list_offsets)
    )
    return pa.ListArray.from_arrays(list_offsets, np.int32(relative_offsets))


def _pack_ids(id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().to_numpy().astype("<u4")
    packed_ids = batches.unflatten_bytes(
        ids.view(np.uint8), _list_offsets(id_lists) * ids.itemsize
    )
    return packed_ids.cast(pa.binary())


def _list_offsets(id_lists: pa.ListArray) -> np.ndarray:
    return batches.lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())


def _tokens_by_id(ranks: Ranks) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())
