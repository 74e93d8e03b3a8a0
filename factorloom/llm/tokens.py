"""Tokenize documents and split them into pieces that fit a model's context window."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from factorloom.llm import batches
from factorloom.llm.batches import Ragged
from factorloom.llm.words import text_or_empty

_MAX_CACHE_BYTES = 25_000_000
_CHUNKS_PER_STRING = 64


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, context_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Return doc_id, piece, start, length and `ids` (little-endian uint32), without a shuffle.

    Each document is encoded with the `tokenizers` file, without adding special tokens, and `eos_id`
    is appended. Only documents longer than `context_length` are split: the first piece holds the
    remainder and all others are full. A null or empty text yields only `eos_id`. Duplicate rows
    each produce their own pieces. The file is read on the driver, so executors don't need a copy.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches.release_memory()
        encoder = CachingEncoder(tokenizer_json.value)
        for batch in batches.rebatch_by_size(batch_iter):
            encoded = encoder.encode(batch["text"])
            ids = np.insert(encoded.values, encoded.offsets[1:], eos_id)
            doc_lengths = np.diff(encoded.offsets) + 1
            first_piece_idx = batches.lengths_to_offsets(
                -(-doc_lengths // context_length)
            )
            piece_lengths = Ragged(
                np.full(first_piece_idx[-1], context_length), first_piece_idx
            )
            piece_lengths.values[first_piece_idx[:-1]] = (
                doc_lengths - 1
            ) % context_length + 1
            offsets = batches.lengths_to_offsets(piece_lengths.values)
            doc_idx = piece_lengths.owners()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_lengths.places().astype(np.int32),
                    "start": offsets[:-1] - offsets[first_piece_idx[doc_idx]],
                    "length": piece_lengths.values,
                    "ids": _binary_slices(ids, offsets),
                }
            )
        del encoder
        batches.release_memory()

    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class CachingEncoder:
    """Tokenizer wrapper that returns identical ids but caches the encoding of each distinct word.

    With a byte-level tokenizer, a token never spans from a visible character into the following
    whitespace, or from a letter into punctuation. Texts are split at those boundaries and the
    chunks are looked up in the cache. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.token_bytes = _token_byte_lengths(json.loads(tokenizer_json))
        self.chunks = self.chunk_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        if self.token_bytes is None:
            return self._ask(texts)
        data, offsets = batches.to_byte_arrays(texts)
        is_split_point = _find_safe_split_points(data)
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        chunks = _binary_slices(data, split_points).dictionary_encode()
        ids = batches.to_byte_arrays(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return Ragged(
            ids.values.view("<u4"),
            ids.offsets[np.searchsorted(split_points, offsets)] // 4,
        )

    def _look_up(self, distinct_chunks: pa.Array) -> pa.Array:
        if self.chunks.nbytes + self.chunk_ids.nbytes > _MAX_CACHE_BYTES:
            self.chunks = self.chunk_ids = pa.array([], pa.binary())
        hits = pc.index_in(self.chunks, distinct_chunks).fill_null(-1).to_numpy()
        cache_idx = np.full(len(distinct_chunks), -1)
        cache_idx[hits[hits >= 0]] = np.flatnonzero(hits >= 0)
        if len(misses := distinct_chunks.filter(cache_idx < 0)):
            cache_idx[cache_idx < 0] = len(self.chunks) + np.arange(len(misses))
            self.chunks = pa.concat_arrays([self.chunks, misses])
            self.chunk_ids = pa.concat_arrays(
                [self.chunk_ids, self._encode_chunks(misses)]
            )
        return self.chunk_ids.take(cache_idx)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Concatenate chunks at safe split points, encode them, and split ids by byte offset."""
        data, offsets = batches.to_byte_arrays(chunks)
        is_break = ~_find_safe_split_points(data)[offsets]
        is_break[::_CHUNKS_PER_STRING] = True
        ids = self._ask(
            _binary_slices(data, offsets[is_break]).cast(pa.string())
        ).values
        token_starts = batches.lengths_to_offsets(self.token_bytes[ids])
        return _binary_slices(ids, np.searchsorted(token_starts, offsets))

    def _ask(self, texts: pa.Array) -> Ragged:
        encodings = self.tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )
        return Ragged(ids, batches.lengths_to_offsets(list(map(len, encodings))))


def _token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or None if texts can't be safely split into chunks."""
    if not _splits_on_word_boundaries(config):
        return None
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _splits_on_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or _find_safe_split_points(
                np.frombuffer(token["content"].encode(), np.uint8)
            ).any()
            for token in config.get("added_tokens", [])
        )
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 byte offsets where a byte-level tokenizer always starts a token."""
    is_split_point = np.zeros(len(data) + 1, bool)
    prev_byte, next_byte = data[:-1], data[1:]
    is_visible = (prev_byte > 0x20) & (prev_byte < 0x7F)
    # U+00C0 to U+07FF (Latin, Greek, Cyrillic, Hebrew and Arabic letters) contains no whitespace.
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    is_split_point[1:-1] = is_visible & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    is_split_point[1:-1] |= is_letter & (
        (next_byte == ord(".")) | (next_byte == ord(","))
    )
    return is_split_point


def _binary_slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
