"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lanewise.llm.batches import lengths, split_words

ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 1_000_000
MAX_WORD_BYTES = 32

# Sentinel that rarely occurs in real text, used to delimit words when many are encoded in a single call.
_WORD_SEPARATOR = b"\x01"
_WORDS_PER_CALL = 256
_WORD_IDS_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
# Sample text used to check that a tokenizer treats whitespace only as a word separator.
_PROBE_TEXT = " Two  words,\tthey're\r\n12 34 o'clock. \x01 \x0b\x0cÉté \u0301x 漢字 <b> ".encode()


class TextEncoder:
    """Encodes UTF-8 texts as little-endian 32-bit token ids, without adding special tokens.

    A tokenizer that discards whitespace encodes a word the same way in any context. For such tokenizers, the ids of
    up to `MAX_CACHED_WORDS` words of at most `MAX_WORD_BYTES` are cached in `known`, which avoids most of the work.
    """

    def __init__(self, tokenizer_json: str, known: list[pa.RecordBatch]) -> None:
        self._known = known
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._mark = self._ids(_WORD_SEPARATOR)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        drops_whitespace = self._ids(_PROBE_TEXT) == b"".join(
            map(self._ids, _PROBE_TEXT.split())
        )
        self._by_word = (
            drops_whitespace
            and bool(self._mark)
            and all([token] == token.split() for token in added_tokens)
        )
        pre_tokenizer = self._tokenizer.pre_tokenizer
        splits_punctuation = (
            pre_tokenizer is not None
            and len(pre_tokenizer.pre_tokenize_str("one.two,three")) == 5
        )
        self._detaches_stops = splits_punctuation and not set(".,") & set(
            "".join(added_tokens)
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text, without truncation."""
        if not self._by_word:
            return [self._ids(text) for text in texts.to_pylist()]
        words = split_words(
            _separate_punctuation(texts) if self._detaches_stops else texts
        )
        dict_encoded = words.values.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct `words`, calling the tokenizer only on cache misses."""
        cache = pa.Table.from_batches(self._known, _WORD_IDS_SCHEMA)
        positions = pc.index_in(cache["word"], words)
        hit_idx = positions.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        uncached = words.take(miss_idx)
        batches = (
            uncached[i : i + _WORDS_PER_CALL].to_numpy(False)
            for i in range(0, len(uncached), _WORDS_PER_CALL)
        )
        new_ids = pa.array(chain.from_iterable(map(self._each, batches)), pa.binary())
        # Frequent words appear early, so a full cache stops growing instead of evicting entries.
        if len(uncached) and cache.num_rows < MAX_CACHED_WORDS:
            entries = pa.record_batch([uncached, new_ids], schema=_WORD_IDS_SCHEMA)
            self._known.append(entries.filter(lengths(uncached) <= MAX_WORD_BYTES))
        ids = pa.concat_arrays(
            [*cache["ids"].filter(positions.is_valid()).chunks, new_ids]
        )
        return ids.take(np.argsort(np.concatenate([hit_idx, miss_idx])))

    def _each(self, words: np.ndarray) -> list[bytes]:
        ids_per_word = self._ids((b" " + _WORD_SEPARATOR + b" ").join(words)).split(
            self._mark
        )
        return (
            ids_per_word
            if len(ids_per_word) == len(words)
            else list(map(self._ids, words))
        )

    def _ids(self, text: bytes) -> bytes:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE).tobytes()


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each period or comma that follows a letter a-z, so that a word is cached only once."""
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    punct_idx = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    punct_idx = punct_idx[
        (data[punct_idx - 1] >= ord("a")) & (data[punct_idx - 1] <= ord("z"))
    ]
    offsets = np.append(0, np.cumsum(lengths(texts)))
    buffers = (offsets + np.searchsorted(punct_idx, offsets)).astype(
        np.int32
    ), np.insert(data, punct_idx, ord(" "))
    return pa.Array.from_buffers(
        pa.binary(), len(texts), [None, *map(pa.py_buffer, buffers)]
    )
