"""Tokenize documents with a pretrained tokenizer and split the token ids into pieces."""

import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, conv, length, lit, sequence, substr, transform
from tokenizers import Tokenizer

from tripmart.llm.batches import counts_to_offsets, concat_ranges, slice_text_batches
from tripmart.llm.frames import let, select_texts

MAX_TOKENIZER_BYTES = 64 * 2**20
# Per-worker cache size limit. Above it, the least frequently used chunks are evicted.
_MEMO_BYTES = 36 * 2**20
_SLICE_BYTES = 4 * 2**20
_CHUNKS_AT_ONCE = 4096
_ID = np.dtype("<u4")
_PIECE = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of at most ``max_length`` ids.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` packed as little-endian uint32. Only a document's first piece can be shorter than
    ``max_length``. The tokenizer adds no special tokens. Its file is read on the driver and
    broadcast to the executors.

    Every row is treated as a document, including duplicates and rows with a null id. A null or
    empty text yields only ``eos_id``, long texts are not truncated, and empty input returns no
    rows.
    """
    if max_length < 1:
        raise ValueError(f"A piece holds at least one id, not {max_length}")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read(MAX_TOKENIZER_BYTES + 1)
    if len(definition) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{tokenizer_file} is too large to send to the executors")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so the encoder and its cache persist too.
        state = broadcast_state.value
        if "encoder" not in state:
            # Each task has one core, so disable the tokenizer's thread pool.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            state["encoder"] = CachingEncoder(state["definition"])
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            ids, counts = state["encoder"].encode(batch["text"])
            pa.default_memory_pool().release_unused()
            ids_with_eos = np.insert(ids, counts_to_offsets(counts)[1:], eos_id)
            yield _build_pieces_batch(
                batch["doc_id"], ids_with_eos, counts + 1, max_length
            )

    return select_texts(docs).mapInArrow(tokenize_batches, _PIECE)


def ids_as_array(ids: Column | str) -> Column:
    """Unpack binary token ids into an array of longs."""

    def decode_id(raw: Column, pos: Column) -> Column:
        id_bytes = (
            substr(raw, pos + byte, lit(1)) for byte in reversed(range(_ID.itemsize))
        )
        return conv(F.hex(concat(*id_bytes)), 16, 10).cast("long")

    starts = sequence(lit(1), length(ids), lit(_ID.itemsize))
    return let(ids, lambda raw: transform(starts, lambda pos: decode_id(raw, pos)))


class CachingEncoder:
    """A tokenizer wrapper that caches the token ids of each distinct word.

    Plain byte-level BPE never merges a word with a following space, comma or period. Texts are
    split into chunks at those boundaries, and a text's ids are the concatenation of its chunks'
    ids. For any other tokenizer type, texts are encoded without splitting.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_words = _splits_after_words(json.loads(definition))
        # Cache state: chunks, their concatenated ids, and per-chunk token and usage counts.
        self.chunks = pa.array([], pa.large_string())
        self.ids = np.zeros(0, _ID)
        self.sizes = self.uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        texts = texts.fill_null("").cast(pa.large_string())
        chunks, chunk_counts = (
            _split_into_chunks(texts)
            if self.by_words
            else (texts, np.ones(len(texts), int))
        )
        indices = self._memorize(chunks)
        ids = self.ids[
            concat_ranges(counts_to_offsets(self.sizes)[indices], self.sizes[indices])
        ]
        return ids, np.diff(
            counts_to_offsets(self.sizes[indices])[counts_to_offsets(chunk_counts)]
        )

    def _memorize(self, chunks: pa.Array) -> np.ndarray:
        """Encode and cache any uncached chunks, and return the cache index of every chunk."""
        while self.chunks.nbytes + self.ids.nbytes > _MEMO_BYTES:
            self._forget_rare()
        n_cached = len(self.chunks)
        dict_array = pa.concat_arrays([self.chunks, chunks]).dictionary_encode()
        ids, sizes = [self.ids], [self.sizes]
        for start in range(n_cached, len(dict_array.dictionary), _CHUNKS_AT_ONCE):
            new_chunks = dict_array.dictionary.slice(start, _CHUNKS_AT_ONCE).to_pylist()
            results = self.tokenizer.encode_batch_fast(
                new_chunks, add_special_tokens=False
            )
            encoded = pa.array(
                [result.ids for result in results], pa.list_(pa.uint32())
            )
            ids.append(encoded.flatten().to_numpy())
            sizes.append(encoded.value_lengths().to_numpy())
        indices = dict_array.indices.to_numpy()[n_cached:]
        usage_counts = np.bincount(indices, minlength=len(dict_array.dictionary))
        usage_counts[:n_cached] += self.uses
        self.chunks, self.uses = dict_array.dictionary, usage_counts
        self.ids, self.sizes = np.concatenate(ids), np.concatenate(sizes)
        return indices

    def _forget_rare(self) -> None:
        retained = np.flatnonzero(self.uses > 1)
        self.ids = self.ids[
            concat_ranges(counts_to_offsets(self.sizes)[retained], self.sizes[retained])
        ]
        self.chunks = self.chunks.take(retained)
        self.sizes, self.uses = self.sizes[retained], self.uses[retained] // 2


def _splits_after_words(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(
            set(token["content"]) & set(" ,.") or token["rstrip"]
            for token in definition["added_tokens"]
        )
    )


def _split_into_chunks(texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts at byte-level word boundaries; return the chunks and the count per text."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    raw = np.frombuffer(data, np.uint8)
    is_letter = ((raw | 0x20) >= ord("a")) & ((raw | 0x20) <= ord("z"))
    ends_visible_char = (raw > ord(" ")) & (raw <= ord("~"))
    # No two-byte UTF-8 character at or above U+00C0 is whitespace.
    ends_visible_char[1:] |= (raw[:-1] >= 0xC3) & (raw[:-1] <= 0xDF)
    is_punct = (raw[1:] == ord(",")) | (raw[1:] == ord("."))
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[1:-1] = (ends_visible_char[:-1] & (raw[1:] == ord(" "))) | (
        is_letter[:-1] & is_punct
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return chunks, np.diff(np.searchsorted(boundaries, offsets))


def _build_pieces_batch(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_pieces = -(-counts // max_length)
    doc_indices = np.repeat(np.arange(len(counts)), n_pieces)
    piece_indices = concat_ranges(np.zeros_like(counts), n_pieces)
    end_offsets = (
        counts[doc_indices] - (n_pieces[doc_indices] - 1 - piece_indices) * max_length
    )
    lengths = np.minimum(end_offsets, max_length)
    byte_offsets = pa.py_buffer(
        (counts_to_offsets(lengths) * _ID.itemsize).astype(np.int32)
    )
    packed = pa.Array.from_buffers(
        pa.binary(), len(doc_indices), [None, byte_offsets, pa.py_buffer(ids)]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": end_offsets - lengths,
            "length": lengths,
            "ids": packed,
        }
    )
