"""Encode texts as token ids using the tokenizers library."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from voltframe.llm.common.arrays import iter_text_slices

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_MAX_CACHED_WORDS = 2_000_000
_MAX_CACHED_BYTES = 96 << 20
# A plain word is a run of Latin letters followed by at most one punctuation mark.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x130))))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]?)")
# Tokenizer JSON configs for normalizers that never look across whitespace and pre-tokenizers that split on and drop it.
_WORDWISE_NORMALIZERS = [
    *({"type": name} for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    *({"type": name} for name in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")),
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}


class TextEncoder:
    """Encodes full texts using a JSON tokenizer definition, without special tokens, padding or truncation.

    If the tokenizer's pipeline is known to split on whitespace and drop it, a text's token ids are the concatenated ids
    of its words. In that case each distinct word is encoded once and stored in a bounded cache. All other tokenizers
    encode the full text directly.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)

    @property
    def vocabulary_size(self) -> int:
        """The highest token id plus one."""
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts. Return the flattened token ids and each text's start offset, plus the end offset."""
        if not self._drops_white_space:
            token_ids = self._encode_each(texts)
            return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        token_ids = self._look_up(words.flatten())
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[words.offsets.to_numpy()],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        config = json.loads(self._definition)
        first_step, *remaining_steps = _steps(
            config["pre_tokenizer"], "pretokenizers"
        ) or [None]
        return (
            all(
                step in _WORDWISE_NORMALIZERS
                for step in _steps(config["normalizer"], "normalizers")
            )
            and first_step in _WORD_PRE_TOKENIZERS
            and remaining_steps in ([], [_BYTE_LEVEL_CONFIG])
            and not config["model"].get("dropout")
            and not any(
                re.search(r"\s", token["content"]) for token in config["added_tokens"]
            )
        )

    @cached_property
    def _spelling(self) -> dict[int, str] | None:
        """A translation table from each plain-word character to its normalized, pre-tokenized form.

        Normalization and pre-tokenization dominate the library's runtime. They can be skipped for plain words as long
        as they only map each letter independently and split off the punctuation mark; otherwise this is None.
        """
        if not self._drops_white_space:
            return None
        char_map = {
            ord(character): "".join(self._pieces(character))
            for character in _LETTERS + _PUNCTUATION
        }
        samples = (
            (letters, punctuation)
            for letters in (_LETTERS, _LETTERS[::-1])
            for punctuation in _PUNCTUATION
        )
        if any(
            self._pieces("".join(parts)) != [part.translate(char_map) for part in parts]
            for parts in samples
        ):
            return None
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            char_map
            if all(
                token.content.strip(_LETTERS + _PUNCTUATION) for token in added_tokens
            )
            else None
        )

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if (
            len(self._words) > _MAX_CACHED_WORDS
            or self._words.nbytes + self._word_ids.nbytes > _MAX_CACHED_BYTES
        ):
            # Evict the newer half: words are cached in first-seen order, so frequent words are at the front.
            n_retained = len(self._words) // 2
            self._words, self._word_ids = (
                self._words[:n_retained],
                self._word_ids[:n_retained],
            )
        dict_encoded = words.dictionary_encode()
        # Probe the batch's smaller hash table with the cached words; misses (-1) go to an extra trailing slot.
        dict_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary) + 1, -1)
        cache_indices[dict_indices] = np.arange(len(dict_indices))
        uncached_indices = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[uncached_indices] = len(dict_indices) + np.arange(
            len(uncached_indices)
        )
        new_words = dict_encoded.dictionary.take(uncached_indices)
        word_ids = pa.concat_arrays([self._word_ids, self._encode_each(new_words)])
        self._words, self._word_ids = (
            pa.concat_arrays([self._words, new_words]),
            word_ids,
        )
        return word_ids.take(cache_indices[dict_encoded.indices.to_numpy()])

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encoded_chunks = (
            pa.array([self._ids(text) for text in chunk.to_pylist()], _TOKEN_IDS_TYPE)
            for chunk in iter_text_slices(texts, 1 << 16)
        )
        return pa.concat_arrays([pa.array([], _TOKEN_IDS_TYPE), *encoded_chunks])

    def _ids(self, text: str) -> list[int]:
        if self._spelling and (word_match := _PLAIN_WORD_PATTERN.fullmatch(text)):
            tokenize = self._tokenizer.model.tokenize
            return [
                token.id
                for part in word_match.groups()
                if part
                for token in tokenize(part.translate(self._spelling))
            ]
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _steps(config: dict | None, steps_key: str) -> list[dict]:
    return config.get(steps_key, [config]) if config else []
