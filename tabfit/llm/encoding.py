"""Encode texts with a pretrained tokenizer, tokenizing each distinct pre-token only once.

A tokenizer first splits text into pre-tokens, roughly words, and never merges across their
boundaries. Splitting at a subset of those boundaries preserves the token ids and allows caching.
"""

import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa

from tabfit.llm.id_cache import ID_BYTES, TokenIdCache
from tabfit.llm.workers import unflatten_binary_array, flatten_binary_array

# Each worker's cache has about a million slots and uses 61 MB.
CACHE_BITS = 20

# Tokenizer output takes hundreds of bytes per word, so encode in batches to limit memory use.
_ENCODE_BATCH_SIZE = 512

# The pre-tokenizer pattern used by lowercase word vocabularies, and the normalizers that process
# each side of a split point independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_SPACE = _build_byte_mask(whitespace.encode())
_IS_LETTER = _build_byte_mask(ascii_letters.encode())
_IS_SPACE_OR_PUNCTUATION = _IS_SPACE | _build_byte_mask(b".,;:!?")
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = _build_byte_mask(b"\x80\x81\x9a\xa0\xc2")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of tokenizer file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens for a batch of texts.

    Text ``i`` consists of the entries of ``distinct`` at indices ``order[bounds[i]:bounds[i + 1]]``.
    """

    distinct: pa.LargeBinaryArray
    order: np.ndarray
    bounds: np.ndarray


class TextEncoder:
    """A broadcastable wrapper for a ``tokenizers`` (.json) or ``sentencepiece`` (.model) tokenizer.

    It adds no special tokens and applies no padding or truncation. Special token strings in the
    input get the library's default handling. If splitting is not known to be safe for the
    tokenizer, each text is treated as one pre-token, which is still exact but slower.
    """

    def __init__(self, path: str):
        self._content = Path(path).read_bytes()
        self._is_sentencepiece = Path(path).suffix == ".model"
        self._may_cut = not self._is_sentencepiece and _is_split_safe(
            json.loads(self._content)
        )

    def split(self, texts: pa.LargeBinaryArray) -> PreTokens:
        """Split UTF-8 texts into pre-tokens."""
        data, offsets = flatten_binary_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._may_cut:
            is_boundary[_find_split_points(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = unflatten_binary_array(data, boundaries).dictionary_encode()
        text_bounds = np.searchsorted(boundaries, offsets)
        return PreTokens(
            dict_encoded.dictionary, dict_encoded.indices.to_numpy(), text_bounds
        )

    def encode(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the ``len(texts) + 1`` offsets delimiting the texts."""
        pre_tokens = self.split(texts)
        data, offsets = flatten_binary_array(
            self._packed_ids(pre_tokens.distinct).take(pre_tokens.order)
        )
        return data.view(np.uint32), offsets[pre_tokens.bounds] // ID_BYTES

    def lengths(self, pre_tokens: pa.LargeBinaryArray) -> np.ndarray:
        """Return the token count of each distinct pre-token."""
        return (
            np.diff(flatten_binary_array(self._packed_ids(pre_tokens))[1]) // ID_BYTES
        )

    def _packed_ids(self, pre_tokens: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the packed ids (``ID_BYTES`` each) of each distinct pre-token.

        Only pre-tokens missing from this worker's cache are sent to the tokenizer.
        """
        is_cached, cached_ids = self._cache.find(pre_tokens)
        cache_misses = pre_tokens.filter(~is_cached)
        new_ids = self._tokenized(cache_misses)
        self._cache.add(cache_misses, new_ids)
        indices = (
            np.where(
                is_cached, is_cached.cumsum(), len(cached_ids) + (~is_cached).cumsum()
            )
            - 1
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(indices)

    def _tokenized(self, pre_tokens: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        chunks, list_type = [], pa.large_list(pa.uint32())
        for start in range(0, len(pre_tokens), _ENCODE_BATCH_SIZE):
            batch = pre_tokens[start : start + _ENCODE_BATCH_SIZE].to_numpy(
                zero_copy_only=False
            )
            texts = [pre_token.decode(errors="replace") for pre_token in batch]
            ids = pa.array(self._tokenize(texts), list_type)
            chunks.append(
                unflatten_binary_array(
                    ids.values.to_numpy(), ID_BYTES * ids.offsets.to_numpy()
                )
            )
        return pa.chunked_array(chunks, pa.large_binary()).combine_chunks()

    @cached_property
    def _cache(self) -> TokenIdCache:
        return TokenIdCache(CACHE_BITS)

    @cached_property
    def _tokenize(self):
        """A function that maps texts to lists of token ids.

        Imports are lazy, so only the library this tokenizer uses has to be installed.
        """
        if self._is_sentencepiece:
            from sentencepiece import SentencePieceProcessor

            return SentencePieceProcessor(
                model_proto=self._content, num_threads=1
            ).encode

        from tokenizers import Tokenizer

        # Disable parallelism by default, since a Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return byte offsets where whitespace follows non-whitespace or one of ``.,;:!?`` follows a letter."""
    candidates = np.flatnonzero(_IS_SPACE_OR_PUNCTUATION.take(data[1:])) + 1
    prev_bytes = data[candidates - 1]
    after_space = (prev_bytes <= ord(" ")) | (
        (prev_bytes >= 0x80) & _IS_UNICODE_SPACE_BYTE[data[candidates - 2]]
    )
    return candidates[
        np.where(_IS_SPACE[data[candidates]], ~after_space, _IS_LETTER[prev_bytes])
    ]


def _is_split_safe(config: dict) -> bool:
    """Return whether a ``tokenizers`` config is known never to merge across :func:`_find_split_points`."""

    def get_steps(name: str, sequence_key: str) -> list[dict]:
        return (
            config[name].get(sequence_key, [config[name]]) if config.get(name) else []
        )

    def is_safe_added_token(token: dict) -> bool:
        content = np.frombuffer(f"a{token['content']}".encode(), np.uint8)
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return not is_context_sensitive and not len(_find_split_points(content))

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    other_steps = [step for step in pre_tokenizers if step != _WORD_SPLIT]
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in other_steps
        )
        and any(
            step == _WORD_SPLIT or step.get("use_regex", True)
            for step in pre_tokenizers
        )
        and all(map(is_safe_added_token, config.get("added_tokens", ())))
    )
