"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pairloom.llm.batches import (
    Columns,
    as_bytes,
    lengths_to_offsets,
    unpack_binary_array,
    map_chunks,
    positions_within_runs,
    pack_binary_array,
)
from pairloom.llm.corpus import select_id_and_text

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_CHUNK_BYTES = 4 << 20
# Maximum number of words in a worker's token id cache, and of uncached words tokenized per call.
_WORD_CACHE_SIZE = 600_000
_WORDS_PER_CALL = 256


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split only the documents longer than ``capacity``.

    Every piece of a document except the first has exactly ``capacity`` tokens. The result has one row per piece:
    ``doc_id``, the ``piece`` index, the ``start`` and ``length`` within the document's token ids, and the ``ids``
    as little-endian 32-bit integers. ``tokenizer_file`` is a local JSON file for the ``tokenizers`` library; the
    loaded tokenizer is broadcast to the workers.

    A null or empty text yields one piece containing only the end id. Every row is tokenized, even if its id is
    null or duplicated, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, not {capacity}")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # The empty dict is the per-worker word cache, which lives as long as the worker's copy of the broadcast.
    shared = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, *_get_word_boundary_rules(tokenizer), {})
    )
    return map_chunks(
        select_id_and_text(docs),
        partial(_tokenize_chunk, shared, end_id, capacity),
        _PIECE_SCHEMA,
        chunk_bytes=_CHUNK_BYTES,
    )


def _tokenize_chunk(
    shared: Broadcast, end_id: int, capacity: int, chunk: pa.RecordBatch
) -> Columns:
    ids, offsets = _encode_texts(chunk["text"], *shared.value)
    ids = np.insert(ids, offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(chunk)), piece_counts)
    piece_indices = positions_within_runs(piece_counts)
    ends = (doc_lengths - (piece_counts - 1) * capacity)[
        doc_indices
    ] + piece_indices * capacity
    lengths = np.minimum(ends, capacity)
    return [
        chunk["doc_id"].take(doc_indices),
        piece_indices,
        ends - lengths,
        lengths,
        pack_binary_array(ids, lengths_to_offsets(lengths)),
    ]


def _get_word_boundary_rules(tokenizer: Tokenizer) -> tuple[np.ndarray, bytes]:
    """Return the rules for splitting text into cacheable words without changing its token ids.

    A plain byte-level tokenizer never merges across a space that precedes non-whitespace, nor merges a letter
    with the punctuation after it. Returns a mask of the bytes that start a word after a space, and the bytes that
    terminate a word. Any other tokenizer gets no boundaries, so its texts are encoded whole.
    """
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    special_tokens = [token["content"].encode() for token in added_tokens]
    word_start_mask = np.zeros(256, bool)
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        not is_plain_byte_level
        or config["normalizer"]
        or any(" " in token["content"] or token["rstrip"] for token in added_tokens)
    ):
        return word_start_mask, b""
    # U+3000 is the highest Unicode whitespace code point.
    whitespace = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]
    word_start_mask[:] = True
    word_start_mask[[text[0] for text in whitespace + special_tokens]] = False
    return word_start_mask, b".,!?\n".translate(None, b"".join(special_tokens))


def _encode_texts(
    texts: pa.Array,
    tokenizer: Tokenizer,
    word_start_mask: np.ndarray,
    terminators: bytes,
    cache: dict[bytes, bytes],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of the texts and the offsets that delimit each text."""
    data, offsets = unpack_binary_array(texts, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[
        spaces[word_start_mask[data[spaces + 1]] & ~is_boundary[spaces + 1]]
    ] = True
    is_letter = (data[:-1] | 0x20) - ord("a") < 26
    for terminator in terminators:
        is_boundary[1:-1] |= is_letter & (data[1:] == terminator)
    word_offsets = np.flatnonzero(is_boundary)

    words = pack_binary_array(data, word_offsets).dictionary_encode()
    unique_words = as_bytes(words.dictionary)
    encoded = list(map(cache.get, unique_words))
    cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
    for start in range(0, len(cache_misses), _WORDS_PER_CALL):
        batch_indices = cache_misses[start : start + _WORDS_PER_CALL]
        new_words = [unique_words[index] for index in batch_indices]
        new_ids = _encode_words(tokenizer, new_words)
        for index, ids in zip(batch_indices, new_ids):
            encoded[index] = ids
        cacheable = (entry for entry in zip(new_words, new_ids) if len(entry[0]) <= 32)
        cache.update(islice(cacheable, _WORD_CACHE_SIZE - len(cache)))
    ids, token_offsets = unpack_binary_array(
        pa.array(encoded, pa.large_binary()).take(words.indices), TOKEN_ID_DTYPE
    )
    return ids, token_offsets[np.searchsorted(word_offsets, offsets)]


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    texts = [word.decode(errors="replace") for word in words]
    encoding = tokenizer.encode(texts, is_pretokenized=True, add_special_tokens=False)
    offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
    return as_bytes(pack_binary_array(np.array(encoding.ids, TOKEN_ID_DTYPE), offsets))
