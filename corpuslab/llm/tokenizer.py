"""Encode whole documents with a ``tokenizers`` file.

Token ids are stored as one binary value per document, packed as little-endian unsigned 32-bit integers, which Spark
copies, slices and stores far faster than an array. ``decode_id_array`` converts such a value to an array.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from corpuslab.llm.batches import binary_array, flatten_bytes, map_text_batches
from corpuslab.llm.documents import KEY_FIELD, select_keyed_texts
from corpuslab.sources import files

ID_TYPE = np.dtype("<u4")
DEFAULT_FILE = "byte_bpe_50k.json"
END_ID = 2

_MAX_FILE_BYTES = 64 << 20
_CACHE_BYTES = 20 << 20
_WORDS_PER_TEXT = 32
_TEXTS_PER_CALL = 64
_AFTER_WORD = b" \n.,!?:;"
_SPACED, _PUNCTUATED, _ALONE = range(3)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition with its end-of-document id and vocabulary size."""

    shared: Broadcast
    end_id: int
    size: int

    @property
    def definition(self) -> str:
        """The JSON content of the tokenizer file."""
        return self.shared.value["definition"]

    def encoder(self) -> "Encoder":
        """Return the encoder for use in a task. It lives in the broadcast value, so its word cache is reused across tasks."""
        if "encoder" not in self.shared.value:
            self.shared.value["encoder"] = Encoder(
                self.definition, self.end_id, self.shared.value["token_bytes"]
            )
        return self.shared.value["encoder"]


def load_vocabulary(
    spark: SparkSession, path: str | None = None, end_id: int = END_ID
) -> Vocabulary:
    """Load and broadcast a tokenizer from a local path or URI; defaults to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    uri = path if ":/" in path else f"file://{Path(path).absolute()}"
    definition = files.read_bytes(spark, uri, _MAX_FILE_BYTES).decode()
    max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    parsed = json.loads(definition)
    payload = {
        "definition": definition,
        "token_bytes": (
            _token_bytes(parsed) if _encodes_words_independently(parsed) else None
        ),
    }
    return Vocabulary(spark.sparkContext.broadcast(payload), end_id, max_id + 1)


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``key`` and ``ids`` for each row: the full text encoded without adding special tokens, then the end id."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        for batch in batches:
            yield pa.record_batch(
                {"key": batch["key"], "ids": encoder.encode(batch["text"])}
            )

    return map_text_batches(
        select_keyed_texts(documents), encode_batches, f"{KEY_FIELD}, ids binary"
    )


def decode_id_array(ids: Column) -> Column:
    """Decode packed binary token ids into an array of integers."""

    @F.arrow_udf("array<int>")
    def unpack(values: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(values)
        return pa.ListArray.from_arrays(
            offsets // ID_TYPE.itemsize, data.view(ID_TYPE).astype(np.int32)
        )

    return unpack(ids)


class Encoder:
    """A per-worker tokenizer with a word-level cache.

    A byte-level BPE never merges across word boundaries, so texts are split into words and each distinct word is
    tokenized once. This produces the same ids several times faster. Other tokenizer types have no ``token_bytes``
    and encode whole texts.
    """

    def __init__(self, definition: str, end_id: int, token_bytes: np.ndarray | None):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = token_bytes
        self._end = np.array(end_id, ID_TYPE).tobytes()
        # The cache uses two parallel arrays, which take a fifth of the memory of a dict.
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed binary token ids and append the end id."""
        if self._token_bytes is None:
            packed_ids = pa.array(
                [ids.tobytes() for ids in self._ids(texts.to_pylist())]
            )
        else:
            packed_ids = self._encode_by_word(texts)
        return pc.binary_join_element_wise(packed_ids.cast(pa.binary()), self._end, b"")

    def _ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        for batch in batched(texts, _TEXTS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield np.array(encoding.ids, ID_TYPE)

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).cast(pa.binary()).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return binary_array(ids, word_offsets[np.searchsorted(boundaries, offsets)])

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        if self._known_words.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            # Evict the newer half of the cache, since the words seen first tend to be the most frequent.
            half = len(self._known_words) // 2
            self._known_words, self._known_ids = (
                self._known_words[:half],
                self._known_ids[:half],
            )
        match_indices = pc.index_in(self._known_words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = np.flatnonzero(
            match_indices.is_valid()
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            order, ids = self._encode_words(distinct_words.take(misses))
            cache_indices[misses[order]] = len(self._known_words) + np.arange(
                len(misses)
            )
            self._known_words = pa.concat_arrays(
                [self._known_words, distinct_words.take(misses[order])]
            )
            self._known_ids = pa.concat_arrays([self._known_ids, ids])
        return self._known_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a permutation of the word indices and the words' token ids in that order.

        To amortize the per-text overhead, words are concatenated for encoding and their ids are split by byte length.
        """
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False)
        kinds = np.array(list(map(_classify_word, strings)))
        chunks = (
            chunk
            for kind in (_SPACED, _PUNCTUATED)
            for chunk in batched(strings[kinds == kind], _WORDS_PER_TEXT)
        )
        texts = [*map("".join, chunks), *strings[kinds == _ALONE]]
        ids = np.concatenate(list(self._ids(texts)))
        order = np.argsort(kinds, kind="stable")
        _, word_offsets = flatten_bytes(words.take(order))
        id_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_offsets, side="right"
        )
        return order, binary_array(ids, id_offsets * ID_TYPE.itemsize).cast(pa.binary())


def _encodes_words_independently(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not definition.get("normalizer")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and set(pre_tokenizers.ByteLevel.alphabet()) <= model["vocab"].keys()
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            byte in token["content"].encode()
            for token in added_tokens
            for byte in _AFTER_WORD
        )
    )


def _token_bytes(definition: dict) -> np.ndarray:
    """Return each token's byte length, indexed by id. A byte-level vocabulary uses one character per byte."""
    lengths = {
        token_id: len(token) for token, token_id in definition["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode())
        for token in definition["added_tokens"]
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _classify_word(word: str) -> int:
    """Classify a word. Words of the same kind, except ``_ALONE``, can be concatenated without changing their ids."""
    first, last = word[0], word[-1]
    if first == " " and not last.isspace():
        return _SPACED
    return (
        _PUNCTUATED
        if first.encode() in _AFTER_WORD and last.isascii() and last.isalpha()
        else _ALONE
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag each ``_AFTER_WORD`` byte after an ASCII letter and each space after a known non-whitespace character."""
    lead = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    after_letter = ((prev | 0x20) >= ord("a")) & ((prev | 0x20) <= ord("z"))
    # Visible ASCII, or a code point from U+00C0 to U+07FF.
    after_visible = (prev > 0x20) & (prev < 0x7F) | (lead >= 0xC3) & (lead <= 0xDF)
    mask = np.zeros(len(data) + 1, bool)
    mask[2:-1] = after_visible & (current == 0x20) | after_letter & np.any(
        [current == byte for byte in _AFTER_WORD], axis=0
    )
    return mask
