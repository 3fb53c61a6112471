"""Encode documents as token ids using a public tokenizer."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dishledger.llm.batches import offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
_WORDS_PER_CALL = 256


class Encoder:
    """Text encoder backed by a `tokenizers` file, read on the driver and serialized with each task.

    `path` defaults to `byte_bpe_50k.json` in the `TOKENIZER_DIR` directory. No special tokens
    are added, and padding and truncation are disabled.
    """

    def __init__(self, path: str | Path | None = None) -> None:
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_words = _supports_per_word_encoding(json.loads(self._definition))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets. Nulls are treated as empty.

        Large batches are fastest because they contain the most repeated words.
        """
        texts = texts.fill_null("")
        if not self._by_words:
            return self._encode_plainly(texts.to_pylist())
        words, text_offsets = _split_before_spaces(texts)
        dict_encoded = words.dictionary_encode()
        token_ids, token_offsets = self._encode_words(dict_encoded.dictionary)
        ids_by_word = pa.LargeListArray.from_arrays(token_offsets, token_ids).take(
            dict_encoded.indices
        )
        return (
            ids_by_word.values.to_numpy(),
            ids_by_word.offsets.to_numpy()[text_offsets],
        )

    def _encode_plainly(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = _load_tokenizer(self._definition)[0].encode_batch_fast
        token_ids = [
            np.uint32(encode([text], add_special_tokens=False)[0].ids) for text in texts
        ]
        counts = np.fromiter(map(len, token_ids), np.int64)
        return np.concatenate([np.zeros(0, np.uint32), *token_ids]), offsets(counts)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in chunks, then recover each word's offsets from the token byte lengths."""
        data, byte_offsets = _get_bytes_and_offsets(words)
        split_points = chain(
            byte_offsets[~_find_safe_split_points(data)[byte_offsets]],
            byte_offsets[::_WORDS_PER_CALL],
        )
        chunks = [
            data[start:end].tobytes().decode()
            for start, end in pairwise(sorted(set(split_points)))
        ]
        token_ids, _ = self._encode_plainly(chunks)
        token_lengths = _load_tokenizer(self._definition)[1]
        return token_ids, np.searchsorted(
            offsets(token_lengths[token_ids]), byte_offsets
        )


@lru_cache(maxsize=2)
def _load_tokenizer(definition: str) -> tuple[Tokenizer, np.ndarray]:
    """Return the tokenizer and an array of token lengths indexed by token id."""
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return tokenizer, token_lengths


def _supports_per_word_encoding(definition: dict) -> bool:
    """Check for plain byte-level BPE, where no token spans a word and the following space.

    In that case each distinct word in a batch only needs to be encoded once.
    """
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and "merges" in model
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or " " in text or not text.isascii()
            for token in definition.get("added_tokens", [])
            for text in [token["content"]]
        )
    )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words, including leading spaces, and each text's offsets into the word array."""
    data, byte_offsets = _get_bytes_and_offsets(texts)
    split_mask = _find_safe_split_points(data)
    split_mask[byte_offsets] = True
    split_points = np.flatnonzero(split_mask)
    words = pa.LargeStringArray.from_buffers(
        len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
    )
    return words, np.searchsorted(split_points, byte_offsets)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that follow a visible ASCII character or a two-byte letter."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_visible[:-1] & (data[1:] == 0x20)
    return split_mask


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and each text's byte offsets."""
    byte_offsets = offsets(pc.binary_length(texts).to_numpy())
    data_buffer = pa.concat_arrays([texts]).buffers()[2] or b""
    return np.frombuffer(data_buffer, np.uint8, byte_offsets[-1]), byte_offsets
