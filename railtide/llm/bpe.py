"""Byte-level BPE encoding and decoding of documents.

Token ids are stored as one binary value per document, four little-endian bytes per id. Training data loaders
memory-map this layout, and it moves between Spark and Python with no per-token overhead.
"""

import base64
import os
import struct
from collections.abc import Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.llm.batches import map_batches, offsets, broadcast_per_worker
from railtide.llm.corpus import text_or_empty
from railtide.llm.merging import RankQueue, merge_bytes

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
ID_TYPE = np.dtype("<u4")

# Limits the cache to about 100 MB per worker.
_MAX_CACHED_PIECES = 690_000
_MAX_CACHED_PIECE_LENGTH = 32


class Tokenizer:
    """Byte-level BPE tokenizer defined by a ranked vocabulary and a pre-tokenization regex.

    There are no special tokens; their strings are encoded as ordinary text.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self.ranks, self.pattern = dict(ranks), pattern
        self.n_ids = max(ranks.values()) + 1
        self._splitter = regex.compile(pattern)

    @classmethod
    def load(
        cls, rank_file: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a file of ``<base64 token> <rank>`` lines. Defaults to the multilingual file in ``$TOKENIZER_DIR``."""
        path = (
            Path(rank_file)
            if rank_file
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        lines = (line.split() for line in path.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: str) -> bytes:
        """Encode text as packed token ids."""
        return b"".join(
            map(
                self._pieces.__getitem__, self._splitter.findall(text, concurrent=False)
            )
        )

    def decode(self, packed: Sequence[bytes]) -> pa.Array:
        """Decode each row of packed ids to bytes. Rows with a truncated or unknown id decode to null."""
        truncated_mask = [len(row) % ID_TYPE.itemsize > 0 for row in packed]
        ids, row_offsets = unpack_token_ids(
            [
                b"" if is_truncated else row
                for row, is_truncated in zip(packed, truncated_mask)
            ]
        )
        tokens = self.tokens.take(pa.array(ids, mask=ids >= self.n_ids))
        return pc.binary_join(
            pa.ListArray.from_arrays(
                row_offsets, tokens, mask=pa.array(truncated_mask)
            ),
            b"",
        )

    @cached_property
    def tokens(self) -> pa.Array:
        """Token bytes indexed by id, with null for unassigned ids."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(tokens_by_id.get, range(self.n_ids)), pa.binary())

    @cached_property
    def _pieces(self) -> "_EncodedPieces":
        return _EncodedPieces(self.ranks, self.n_ids)


class _EncodedPieces(dict):
    """Cache of packed ids per pre-token. Fills to capacity and resets after many misses to adapt to changing input."""

    def __init__(self, ranks: Mapping[bytes, int], n_ids: int):
        self._ranks = ranks
        self._queue = RankQueue(n_ids)
        self._misses = 0

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        ids = (
            [self._ranks[raw]]
            if raw in self._ranks
            else merge_bytes(raw, self._ranks, self._queue)
        )
        packed = struct.pack(f"<{len(ids)}I", *ids)
        self._misses += 1
        if self._misses % (8 * _MAX_CACHED_PIECES) == 0:
            self.clear()
        if len(self) < _MAX_CACHED_PIECES and len(raw) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed
        return packed


def encode_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    keep: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
) -> DataFrame:
    """Encode ``text``, returning the ``keep`` columns, ``token_ids`` and ``n_tokens`` for each input row.

    No shuffle is needed, and encoding time is roughly linear in pre-token length. With ``round_trip``, the same pass
    also decodes the ids into the binary column ``decoded``.

    Null or empty text yields no tokens, and invalid UTF-8 is replaced with U+FFFD. Equally ranked merges are applied
    leftmost first. Duplicate rows and null ids are preserved, empty input yields empty output, and other columns are
    ignored.
    """
    get_tokenizer = broadcast_per_worker(docs.sparkSession, tokenizer)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        packed = list(map(get_tokenizer().encode, batch["text"].to_pylist()))
        decoded = (
            get_tokenizer().decode(packed)
            if round_trip
            else pa.nulls(len(packed), pa.binary())
        )
        return pa.record_batch(
            {
                "kept": batch["kept"],
                "token_ids": pa.array(packed, pa.binary()),
                "decoded": decoded,
            }
        )

    texts = docs.select(
        F.struct(*keep).alias("kept"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    encoded = map_batches(
        texts,
        encode_batch,
        f"{texts.select('kept').schema.toDDL()}, token_ids binary, decoded binary",
    )
    n_tokens = token_count("token_ids").alias("n_tokens")
    return encoded.select(
        "kept.*", "token_ids", n_tokens, *(["decoded"] if round_trip else [])
    )


def decode_documents(
    encoded: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``token_ids``, returning the ``keep`` columns and the ``decoded`` bytes for each input row.

    Null ``token_ids`` decode to empty bytes. Rows with a truncated or out-of-vocabulary id decode to null.
    """
    get_tokenizer = broadcast_per_worker(encoded.sparkSession, tokenizer)

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "kept": batch["kept"],
                "decoded": get_tokenizer().decode(batch["token_ids"].to_pylist()),
            }
        )

    ids = encoded.select(
        F.struct(*keep).alias("kept"),
        F.coalesce("token_ids", F.lit(b"")).alias("token_ids"),
    )
    decoded = map_batches(
        ids, decode_batch, f"{ids.select('kept').schema.toDDL()}, decoded binary"
    )
    return decoded.select("kept.*", "decoded")


def token_count(token_ids: Column | str) -> Column:
    """Return the number of token ids in a packed value."""
    return (F.octet_length(token_ids) / ID_TYPE.itemsize).cast("long")


def unpack_token_ids(packed: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Unpack rows into a flat array of token ids and their row offsets, including the final end offset."""
    return np.frombuffer(b"".join(packed), ID_TYPE), offsets(
        [len(row) // ID_TYPE.itemsize for row in packed]
    )
