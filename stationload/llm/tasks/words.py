"""Dictionary-encoded document blocks: the distinct words plus an index for each occurrence.

Integers are serialized as compressed byte planes, reducing each from four bytes to well under two.
"""

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from tokenizers import Tokenizer

# This byte never occurs in valid UTF-8.
_WORD_SEPARATOR = b"\xff"
_CHUNK_SIZE = 1 << 18


def _compress_ints(values: np.ndarray) -> bytes:
    planes = np.asarray(values, "<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def _decompress_ints(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(4, -1)
    return planes.T.ravel().view("<i4")


def pack_words(words: list[bytes]) -> bytes:
    """Serialize and compress a non-empty list of words."""
    return zstandard.compress(_WORD_SEPARATOR.join(words))


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths)).astype(np.int32)


def _iter_chunk_ranges(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield document ranges of about `_CHUNK_SIZE` words or ids, given per-document offsets."""
    boundaries = np.flatnonzero(np.diff(offsets[:-1] // _CHUNK_SIZE, prepend=-1))
    return pairwise([*boundaries, len(offsets) - 1])


def cut_into_blocks(
    batches: Iterable[pa.RecordBatch],
    block_words: int,
    n_buckets: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Group consecutive documents into blocks of about `block_words` words, one row per block."""
    buffered, capacity = [], block_words
    for batch in batches:
        while len(batch):
            # Count one extra word per document so that empty documents also fill a block.
            cumulative_sizes = np.cumsum(batch["words"].value_lengths().to_numpy() + 1)
            n_docs = min(np.searchsorted(cumulative_sizes, capacity) + 1, len(batch))
            buffered.append(batch[:n_docs])
            batch = batch[n_docs:]
            capacity = capacity - cumulative_sizes[n_docs - 1]
            if capacity <= 0:
                yield _build_block(buffered, n_buckets, schema)
                buffered, capacity = [], block_words
    if buffered:
        yield _build_block(buffered, n_buckets, schema)


def _build_block(
    batches: list[pa.RecordBatch], n_buckets: int, schema: pa.Schema
) -> pa.RecordBatch:
    docs = pa.Table.from_batches(batches)
    encoded = pc.list_flatten(docs["words"]).dictionary_encode().combine_chunks()
    # Sort the dictionary by descending frequency so that most indices are small.
    freq_order = np.argsort(
        -encoded.value_counts().field("counts").to_numpy(), kind="stable"
    )
    words = encoded.dictionary.take(freq_order).cast(pa.binary()).to_pylist()
    buckets = [zlib.crc32(word) % n_buckets for word in words]
    words_by_bucket = {}
    for bucket, word in zip(buckets, words):
        words_by_bucket.setdefault(bucket, []).append(word)
    block = {
        "doc_ids": docs["doc_id"].to_pylist(),
        "n_words": _compress_ints(pc.list_value_length(docs["words"]).to_numpy()),
        "places": _compress_ints(
            np.argsort(freq_order).astype(np.uint32)[encoded.indices.to_numpy()]
        ),
        "buckets": _compress_ints(buckets),
        "lists": [
            (bucket, pack_words(bucket_words))
            for bucket, bucket_words in words_by_bucket.items()
        ],
    }
    return pa.RecordBatch.from_pylist([block], schema)


class WordEncodingCache(dict):
    """Maps words to token ids, tokenizing each word on first lookup."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def __missing__(self, word: bytes) -> list[int]:
        self[word] = self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return self[word]


def encode_lists(
    batches: Iterable[pa.RecordBatch], definition: str
) -> Iterator[pa.RecordBatch]:
    """Tokenize word lists sorted by bucket. Lists in the same bucket share a cache."""
    # Python workers are reused and would otherwise retain the memory used to build blocks.
    pa.default_memory_pool().release_unused()
    tokenizer = cache = current_bucket = None
    for batch in batches:
        tokenizer = tokenizer or Tokenizer.from_str(definition)
        lengths = []
        ids = []
        for bucket, compressed in zip(batch["bucket"].to_pylist(), batch["words"]):
            if bucket != current_bucket:
                cache, current_bucket = WordEncodingCache(tokenizer), bucket
            words = zstandard.decompress(compressed.as_py()).split(_WORD_SEPARATOR)
            encoded = [cache[word] for word in words]
            lengths.append(_compress_ints(list(map(len, encoded))))
            ids.append(_compress_ints(list(chain.from_iterable(encoded))))
        encodings = {
            "lengths": pa.array(lengths, pa.binary()),
            "ids": pa.array(ids, pa.binary()),
        }
        yield pa.record_batch(
            {"block": batch["block"], "bucket": batch["bucket"], **encodings}
        )


def assemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebuild tokenized documents from blocks whose `answers` hold encodings sorted by bucket."""
    for block in chain.from_iterable(batch.to_struct_array() for batch in batches):
        encodings = block["answers"].as_py() or []
        lengths, ids = (
            np.concatenate(
                [
                    np.empty(0, np.int32),
                    *(_decompress_ints(entry[name]) for entry in encodings),
                ]
            )
            for name in ("lengths", "ids")
        )
        n_words, word_indices, buckets = (
            _decompress_ints(block[name].as_py())
            for name in ("n_words", "places", "buckets")
        )
        bucketed_tokens = pa.ListArray.from_arrays(_lengths_to_offsets(lengths), ids)
        token_lookup = bucketed_tokens.take(
            np.argsort(np.argsort(buckets, kind="stable"))
        )

        doc_offsets = _lengths_to_offsets(n_words)
        for start, end in _iter_chunk_ranges(doc_offsets):
            word_tokens = token_lookup.take(
                word_indices[doc_offsets[start] : doc_offsets[end]]
            )
            offsets = word_tokens.offsets.to_numpy()[
                doc_offsets[start : end + 1] - doc_offsets[start]
            ]
            yield _build_document_batch(
                block["doc_ids"].values[start:end], offsets, word_tokens.values
            )


def _build_document_batch(
    doc_ids: pa.Array, offsets: np.ndarray, token_ids: pa.Array
) -> pa.RecordBatch:
    buffers = [
        None,
        pa.py_buffer(4 * offsets),
        pa.py_buffer(token_ids.to_numpy().astype("<u4")),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "ids": pa.ListArray.from_arrays(offsets, token_ids),
            "id_bytes": pa.Array.from_buffers(pa.binary(), len(doc_ids), buffers),
        }
    )
