"""Encode batches of texts as token ids using a ``tokenizers`` vocabulary file."""

import os
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from hourbook.files import Folder
from hourbook.llm.arrays import build_list_array, lengths_to_offsets
from hourbook.llm.texts import Texts, is_space

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Capacity of each Python worker's LRU cache of token ids, measured in bytes of cached words.
REMEMBERED_BYTES = 12 << 20

_WORDS_PER_SEQUENCE = 128
_SEQUENCES_PER_CALL = 64

# Lookup table for the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file, read once and broadcast so that executors need no access to its path."""

    content: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Vocabulary":
        """Read a local path or a URI; by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
        path = str(path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}")
        if "://" not in path:
            path = f"file://{os.path.abspath(path)}"
        folder, _, filename = path.rpartition("/")
        return cls(
            spark.sparkContext.broadcast(Folder(spark, folder).read_text(filename))
        )

    def encoder(self) -> "Encoder":
        return _encoder_from_json(self.content.value)


@cache
def _encoder_from_json(content: str) -> "Encoder":
    # A Spark task has one core; the library would otherwise start a thread per core on the host.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_str(content))


class Encoder:
    """Batch equivalent of ``tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    A byte-level tokenizer never merges across word boundaries, and most words in a batch are
    duplicates. For such a tokenizer, only distinct words missing from the cache are encoded,
    which is several times faster.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self.splits_at_word_ends = _splits_at_word_ends(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._memory = pa.array([], pa.binary()), pa.array([], pa.list_(pa.int32()))

    def encode(
        self, texts: Texts, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, ending each text with ``end_id`` if given."""
        encode_by_word = self.splits_at_word_ends and len(texts.data)
        ids, offsets = (
            self._by_distinct_words(texts)
            if encode_by_word
            else self._one_by_one(texts)
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _one_by_one(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.column(pa.string())
        id_chunks = [np.zeros(0, np.int32)]
        lengths = []
        for start in range(0, len(strings), _SEQUENCES_PER_CALL):
            batch = strings.slice(start, _SEQUENCES_PER_CALL).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_chunks.append(
                np.fromiter(chain.from_iterable(e.ids for e in encodings), np.int32)
            )
            lengths.extend(map(len, encodings))
        return np.concatenate(id_chunks), lengths_to_offsets(
            np.array(lengths, np.int64)
        )

    def _by_distinct_words(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        bounds = pre_token_bounds(texts)
        words = Texts(texts.data, bounds).column(pa.binary()).dictionary_encode()
        encoded = self._recall_or_encode(words.dictionary).take(words.indices)
        # Arrow's pool would otherwise retain its temporary buffers, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()
        offsets = encoded.offsets.to_numpy()[bounds.searchsorted(texts.offsets)]
        return encoded.values.to_numpy(), offsets.astype(np.int64)

    def _recall_or_encode(self, words: pa.Array) -> pa.ListArray:
        cached_words, cached_ids = self._memory
        batch_indices = (
            pc.index_in(cached_words, value_set=words).fill_null(-1).to_numpy()
        )
        take_indices = np.full(len(words), -1)
        take_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(take_indices < 0)
        take_indices[misses] = len(cached_words) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [cached_ids, self._encode_words(words.take(misses))]
        ).take(take_indices)

        not_in_batch = pa.array(batch_indices < 0)
        cached_words = pa.concat_arrays([words, cached_words.filter(not_in_batch)])
        cached_ids = pa.concat_arrays([ids, cached_ids.filter(not_in_batch)])
        n_retained = (
            Texts.of(cached_words).offsets.searchsorted(REMEMBERED_BYTES, "right") - 1
        )
        self._memory = cached_words[:n_retained], cached_ids[:n_retained]
        return ids

    def _encode_words(self, column: pa.Array) -> pa.ListArray:
        """Encode words, concatenating them at safe boundaries to avoid a slow call per word."""
        words = Texts.of(column)
        is_sequence_boundary = ~_find_word_ends(words.data)[words.offsets]
        is_sequence_boundary[::_WORDS_PER_SEQUENCE] = True
        ids, _ = self._one_by_one(
            Texts(words.data, words.offsets[is_sequence_boundary])
        )
        return build_list_array(
            lengths_to_offsets(self._token_bytes[ids]).searchsorted(words.offsets), ids
        )


def pre_token_bounds(texts: Texts) -> np.ndarray:
    """Return the distinct byte offsets of text boundaries and word ends followed by whitespace."""
    is_boundary = _find_word_ends(texts.data)
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where ASCII whitespace follows a known non-whitespace character."""
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = is_space(data[1:]) & (data[:-1] > 0x20)
    multibyte_ends = np.flatnonzero(is_word_end[1:] & (data >= 0x80)) + 1
    is_word_end[multibyte_ends] = ~_UNICODE_SPACE_BYTES[data[multibyte_ends - 2]]
    return is_word_end


def _splits_at_word_ends(tokenizer: Tokenizer) -> bool:
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.content.split() != [token.content]
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
