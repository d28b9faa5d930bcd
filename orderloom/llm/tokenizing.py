"""Encode documents to token IDs using a Hugging Face ``tokenizers`` JSON file."""

import json
import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderloom.llm.arrays import lengths_to_offsets, cut, chunk_by_weight, utf8

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CHUNK_BYTES = 4 << 20
MAX_CACHE_BYTES = 64 << 20
WORDS_PER_CALL = 256

_ID_LIST_TYPE = pa.large_list(pa.uint32())
# Lookup table for the second-to-last UTF-8 byte of each non-ASCII whitespace character.
_IS_PENULTIMATE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets where the byte-level pre-tokenizer splits regardless of context.

    It always splits before a space or newline that follows a visible character, and before a period or
    comma that follows an ASCII letter.
    """
    second_prev = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    after_visible = (prev > 0x20) & (
        (prev < 0x7F) | (prev > 0x7F) & ~_IS_PENULTIMATE_SPACE_BYTE[second_prev]
    )
    after_letter = (prev | 0x20) - np.uint8(ord("a")) < 26
    is_split = np.zeros(len(data) + 1, bool)
    is_split[2:-1] = ((current == 0x20) | (current == 0x0A)) & after_visible | (
        (current == ord(".")) | (current == ord(","))
    ) & after_letter
    return is_split


class Encoder:
    """Encode texts to the same IDs as ``tokenizers``, without adding special tokens, and append ``end_id``.

    Byte-level BPE never merges across words, so each distinct word is encoded once and cached, up to
    ``MAX_CACHE_BYTES``. Other tokenizers fall back to encoding whole texts.
    ``path`` is read on the driver and defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.
    """

    def __init__(self, path: str | None, end_id: int):
        self.definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        self.end_id = end_id
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], _ID_LIST_TYPE)

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Encode batches of ``doc_id`` and ``text``, yielding doc IDs, token IDs and offsets per chunk."""
        for batch in batches:
            for chunk in chunk_by_weight(
                pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
            ):
                yield batch["doc_id"][chunk], *self.encode(batch["text"][chunk])
        # Python workers are reused across tasks and would otherwise retain Arrow's freed buffers.
        pa.default_memory_pool().release_unused()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs for all texts, and each text's offsets into it."""
        ids, offsets = (
            self._by_word(texts) if self._splits_at_words else self._by_library(texts)
        )
        return np.insert(
            ids.astype("<u4", copy=False), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _splits_at_words(self) -> bool:
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        return (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and "merges" in model
            and sum(len(token) == 1 for token in model["vocab"]) == 256
            and not any(
                map(
                    model.get,
                    ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
                )
            )
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or token["single_word"]
                or set(token["content"]) & set(" \n.,")
                for token in config["added_tokens"]
            )
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token's text, indexed by token ID."""
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        return np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
        )

    def _by_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.large_string()).to_pylist()
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(encode([text], add_special_tokens=False)[0].ids, np.uint32)
            for text in strings
        ]
        return np.concatenate([np.empty(0, np.uint32), *ids]), lengths_to_offsets(
            list(map(len, ids))
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = utf8(texts)
        is_split = _find_safe_split_points(data)
        is_split[text_offsets] = True
        word_offsets = np.flatnonzero(is_split)
        words = cut(data, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of each word, encoding and caching any misses. ``words`` must be distinct."""
        while self._words.nbytes + self._word_ids.nbytes > MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        if len(new_words):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(new_words)
            )
            self._word_ids = pa.concat_arrays(
                [self._word_ids, self._encode_words(new_words)]
            )
            self._words = pa.concat_arrays([self._words, new_words])
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode many words per call by concatenating those the pre-tokenizer is guaranteed to split again."""
        data, word_offsets = utf8(words)
        is_batch_boundary = ~_find_safe_split_points(data)[word_offsets]
        is_batch_boundary[::WORDS_PER_CALL] = True
        ids, _ = self._by_library(cut(data, word_offsets[is_batch_boundary]))
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
            ids,
        )
