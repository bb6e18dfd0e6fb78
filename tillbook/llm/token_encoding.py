"""Encode texts as token ids using the ``tokenizers`` library."""

from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_REMEMBERED_WORDS = 2_000_000
_WORDS_PER_CALL = 200
_PROBE_TEXT = " It's one  line,\nand a\ttab: 12.5 % of café \r\n\nNew York "


class Encoder:
    """Encodes batches of texts exactly as the tokenizer does, without adding special tokens.

    Most words in a corpus are repeats. If the tokenizer discards whitespace, so that a text's ids
    are the concatenation of its words' ids, each distinct word is encoded once and cached.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._forget()

    def encode(self, texts: pa.Array, eos_id: int) -> pa.ListArray:
        """Return each text's token ids followed by ``eos_id``. Null texts are treated as empty."""
        texts = texts.fill_null("")
        ids, offsets = (
            self._by_word(texts) if self._drops_white_space else self._whole(texts)
        )
        offsets_with_eos = (offsets + np.arange(len(offsets))).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets_with_eos, np.insert(ids, offsets[1:], eos_id)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        return self._ids_of(_PROBE_TEXT) == list(
            chain(*map(self._ids_of, _PROBE_TEXT.split()))
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [np.array(self._ids_of(text.as_py()), np.int32) for text in texts]
        return np.concatenate(encoded), np.cumsum([0, *map(len, encoded)])

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        encoded = self._recall(words.dictionary).take(words.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.take(word_lists.offsets).to_numpy(),
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up each word's token ids, encoding any cache misses. ``words`` must be distinct."""
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        cache_indices = np.full(len(words), -1)
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses.slice(i, _WORDS_PER_CALL)
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_words, batches)])
        self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.array(encoding.ids, np.int32)
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )
