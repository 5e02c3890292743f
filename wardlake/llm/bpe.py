"""Byte-pair encoding (BPE) using an index of pair occurrences, and the matching decoding.

Each partition is read in batches of a few megabytes and split into chunks (:mod:`.chunks`). BPE
merges are applied to the words of all uncached chunks at once (:mod:`.pair_index`), and the token
ids of each text are then built by concatenating those of its chunks.

The vocabulary is a ``tokenizers`` JSON file. That library supplies the file's normaliser,
pre-tokeniser and decoder, whose Unicode tables must match exactly, but does not apply the merges.
"""

import json
import sys
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wardlake.llm.chunks import ChunkPreTokenizer
from wardlake.llm.pair_index import GAP, MergeTable
from wardlake.llm.rows import BatchTransform, map_batches, get_text_strings

_TOKEN_ID_DTYPE = np.dtype("<u4")
_REMEMBERED_CHUNKS = 400_000
# Each active merge rank adds a fixed overhead per batch, so batches are larger than elsewhere.
_BATCH_BYTES = 6 << 20
# Python objects use far more memory than Arrow values, so limit how many are materialised at once.
_OBJECT_BATCH_SIZE = 1 << 14
_UNKNOWN_ID = -2
# Tokenizer file options that affect the token ids but are not implemented here.
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
    "add_prefix_space",
    "single_word",
    "lstrip",
    "rstrip",
    "normalized",
)


def encode(docs: DataFrame, tokenizer_file: str, packed: bool = False) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, matching ``tokenizers`` with no special tokens added.

    The ids are an array or, if ``packed``, little-endian unsigned 32-bit integers in one binary
    value. A special token that appears in the text is encoded as that token. Null and empty texts
    have no tokens, and no truncation or padding is applied.
    """
    definition = _read_tokenizer_definition(tokenizer_file)

    def make_transform() -> BatchTransform:
        codec = BytePairCodec(definition)
        return lambda batch: _build_id_columns(
            codec.encode(get_text_strings(batch)), packed
        )

    return map_batches(
        docs, make_transform, _token_id_fields(packed), batch_size=_BATCH_BYTES
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids`` (array or packed) into a ``decoded`` column, keeping special tokens.

    A null list is treated as empty. Null and out-of-vocabulary ids are skipped.
    """
    definition = _read_tokenizer_definition(tokenizer_file)

    def make_transform() -> BatchTransform:
        codec = BytePairCodec(definition)
        return lambda batch: [codec.decode(_unpack_ids(batch["token_ids"]))]

    return map_batches(encoded, make_transform, "decoded string", sized_by="token_ids")


def round_trip(docs: DataFrame, tokenizer_file: str, packed: bool = False) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single pass through Python."""
    definition = _read_tokenizer_definition(tokenizer_file)

    def make_transform() -> BatchTransform:
        codec = BytePairCodec(definition)

        def encode_and_decode(batch: pa.RecordBatch) -> list:
            ids = codec.encode(get_text_strings(batch))
            return [*_build_id_columns(ids, packed), codec.decode(_unpack_ids(ids))]

        return encode_and_decode

    fields = f"{_token_id_fields(packed)}, decoded string"
    return map_batches(docs, make_transform, fields, batch_size=_BATCH_BYTES)


class BytePairCodec:
    """Per-task BPE tokenizer with a bounded cache of token ids, keyed by text chunk."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._inner_ids = _build_char_id_lookup(vocab, "")
        self._final_ids = _build_char_id_lookup(vocab, suffix)
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special).items()
        }
        self._names = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

        tokenizer = Tokenizer.from_str(
            json.dumps(
                config
                | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
            )
        )
        self._chunker = ChunkPreTokenizer(tokenizer, self._special)
        self._decoder = tokenizer.decoder
        self._known = pa.schema(
            {"chunk": pa.large_string(), "ids": pa.binary()}
        ).empty_table()

    def encode(self, texts: Iterable[str]) -> pa.BinaryArray:
        """Encode each text as packed token ids."""
        if len(self._known) > _REMEMBERED_CHUNKS:
            # Keep the oldest cache entries, as the chunks seen first tend to be the most frequent.
            self._known = self._known[: _REMEMBERED_CHUNKS // 2]
        chunks, offsets = self._chunker.cut(texts)
        dict_encoded = chunks.dictionary_encode()
        ids = self._recalled(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, ids), b"")

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids into text."""
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
        out_of_range = (flat_ids < 0) | (flat_ids >= len(self._names))
        flat_tokens = self._names.take(pa.array(flat_ids, mask=out_of_range))
        offsets = _lengths_to_offsets(pc.list_value_length(ids))
        null_indices = np.flatnonzero(
            flat_tokens.is_null().to_numpy(zero_copy_only=False)
        )
        token_lists = pa.ListArray.from_arrays(
            offsets - np.searchsorted(null_indices, offsets), flat_tokens.drop_null()
        )
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            (self._decoder.decode(tokens.as_py()) for tokens in token_lists),
            pa.string(),
        )

    def _recalled(self, chunks: pa.Array) -> pa.BinaryArray:
        """Look up the packed ids of distinct chunks, encoding and caching any cache misses."""
        entries = self._known.filter(pc.is_in(self._known["chunk"], chunks))
        misses = chunks.filter(pc.invert(pc.is_in(chunks, entries["chunk"])))
        if len(misses):
            new_entries = pa.table(
                [misses, self._learned(misses)], schema=entries.schema
            )
            self._known = pa.concat_tables([self._known, new_entries]).combine_chunks()
            entries = pa.concat_tables([entries, new_entries])
        return (
            entries["ids"].combine_chunks().take(pc.index_in(chunks, entries["chunk"]))
        )

    def _learned(self, chunks: pa.Array) -> pa.BinaryArray:
        """Encode each chunk by concatenating the packed ids of its words and special tokens."""
        word_counts, word_tables = [], []
        for start in range(0, len(chunks), _OBJECT_BATCH_SIZE):
            words_by_chunk = [
                *map(
                    self._chunker.words,
                    chunks.slice(start, _OBJECT_BATCH_SIZE).to_pylist(),
                )
            ]
            word_counts += map(len, words_by_chunk)
            word_tables.append(
                _build_word_table(
                    [word for chunk_words in words_by_chunk for word in chunk_words]
                )
            )
        words, special_ids = (
            column.combine_chunks() for column in pa.concat_tables(word_tables).columns
        )
        dict_encoded = words.dictionary_encode()
        ids = pc.coalesce(
            self._merged(dict_encoded.dictionary).take(dict_encoded.indices),
            special_ids,
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(np.cumsum([0, *word_counts]), ids), b""
        )

    def _merged(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return each word's packed ids after BPE merges, dropping out-of-vocabulary characters."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[0]
        code_points = np.frombuffer(joined.as_py().encode("utf-32-le"), "<u4")
        offsets = _lengths_to_offsets(pc.utf8_length(words))
        symbols = self._inner_ids[code_points]
        symbols[offsets[1:] - 1] = self._final_ids[code_points[offsets[1:] - 1]]
        symbols = np.insert(symbols, offsets, GAP)
        merged = self._merges.apply(symbols[symbols != _UNKNOWN_ID])
        byte_offsets = (
            np.flatnonzero(merged == GAP) - np.arange(len(offsets))
        ) * _TOKEN_ID_DTYPE.itemsize
        buffers = byte_offsets.astype(np.int32), merged[merged != GAP].astype(
            _TOKEN_ID_DTYPE
        )
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, *map(pa.py_buffer, buffers)]
        )


def _build_word_table(words: list[str | int]) -> pa.Table:
    """Build a table with one row per item: either a ``word`` or a packed ``special`` token id."""
    plain_words = [word if isinstance(word, str) else None for word in words]
    special_ids = [
        None if isinstance(word, str) else np.array(word, _TOKEN_ID_DTYPE).tobytes()
        for word in words
    ]
    schema = pa.schema({"word": pa.string(), "special": pa.binary()})
    return pa.table([plain_words, special_ids], schema=schema)


def _build_char_id_lookup(ids: dict[str, int], suffix: str) -> np.ndarray:
    """Build an array mapping each code point to the token id of that character plus ``suffix``."""
    lookup = np.full(sys.maxunicode + 1, _UNKNOWN_ID, np.int32)
    for token, token_id in ids.items():
        if token and token[1:] == suffix:
            lookup[ord(token[0])] = token_id
    return lookup


def _read_tokenizer_definition(tokenizer_file: str) -> str:
    """Read and validate the tokenizer JSON. It ships with tasks, so executors don't need the file."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"]
    if model["type"] != "BPE" or pre_tokenizer is None:
        raise ValueError(f"{tokenizer_file} is not a BPE model with a pre-tokeniser.")
    sections = [
        model,
        pre_tokenizer,
        *pre_tokenizer.get("pretokenizers", []),
        *config["added_tokens"],
    ]
    if unsupported := [
        name
        for name in _UNSUPPORTED_OPTIONS
        if any(section.get(name) for section in sections)
    ]:
        raise ValueError(
            f"{tokenizer_file} uses unsupported options: {', '.join(unsupported)}"
        )
    return definition


def _token_id_fields(packed: bool) -> str:
    return f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"


def _build_id_columns(ids: pa.BinaryArray, packed: bool) -> list:
    return [
        ids if packed else _unpack_ids(ids),
        pc.binary_length(ids).to_numpy() // _TOKEN_ID_DTYPE.itemsize,
    ]


def _unpack_ids(ids: pa.Array) -> pa.ListArray:
    if pa.types.is_list(ids.type):
        return ids
    flat_ids = np.frombuffer(b"".join(ids.fill_null(b"").to_pylist()), _TOKEN_ID_DTYPE)
    offsets = _lengths_to_offsets(pc.binary_length(ids)) // _TOKEN_ID_DTYPE.itemsize
    return pa.ListArray.from_arrays(offsets, flat_ids.astype(np.int32))


def _lengths_to_offsets(lengths: pa.Array) -> np.ndarray:
    return np.append(0, np.cumsum(lengths.fill_null(0).to_numpy()))
