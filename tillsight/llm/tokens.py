"""Text tokenization using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillsight.errors import MissingInputError
from tillsight.llm import arrays

TOKEN = np.dtype("<u4")

_SLICE_BYTES = 3 << 20
_MAX_CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 256

# Pre-tokenizer regex for vocabularies with end-of-word markers; byte-level ones have it built in.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(
            "Pass the folder of the vocabularies or set TOKENIZER_DIR."
        )
    return os.path.join(folder, name)


class Encoder:
    """Encodes each text with ``tokenizers``, appending ``end_id`` but no other special tokens.

    Null text is treated as empty. The vocabulary file only needs to exist on the driver.

    Most words in a corpus repeat, so when tokens cannot cross word boundaries, each worker encodes
    a word once and caches its token ids. Caching does not change the output.
    """

    def __init__(self, spark: SparkSession, vocabulary_path: str, end_id: int) -> None:
        tokenizer = Tokenizer.from_file(vocabulary_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        self.end_id = end_id
        self.is_wordwise = _preserves_word_boundaries(config)
        self._specials = "|".join(
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        cache = {"words": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        self._worker = spark.sparkContext.broadcast((tokenizer, cache))

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize ``text`` in a task, yielding each batch, its flat token ids and row offsets."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in arrays.slice_text_batches(batches, _SLICE_BYTES):
            data, text_offsets = arrays.bytes_and_offsets(batch["text"])
            split_offsets = self._cuts(batch["text"], data, text_offsets)
            words = arrays.to_binary_array(data, split_offsets).dictionary_encode()
            encoded = self._ids_of(words.dictionary.cast(pa.string())).take(
                words.indices
            )
            ids, word_offsets = arrays.bytes_and_offsets(encoded)
            offsets = (
                word_offsets[np.searchsorted(split_offsets, text_offsets)]
                // TOKEN.itemsize
            )
            terminated_ids = np.insert(ids.view(TOKEN), offsets[1:], self.end_id)
            yield batch, terminated_ids, offsets + np.arange(len(offsets))

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return byte offsets that no token can span; texts with special tokens are not split."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.is_wordwise:
            is_letter = (data | 0x20) - ord("a") < 26
            is_visible = data - ord("!") < 94
            starts_word = is_letter | (data - 0xC3 < 0xE0 - 0xC3)
            is_boundary[1:-1] = is_letter[:-1] & (data[1:] < ord("0"))
            is_boundary[1:-1] |= is_visible[:-1] & (
                (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
            )
            is_boundary[:-2] |= (data[:-1] == ord(" ")) & starts_word[1:]
        if self._specials:
            has_special_token = pc.match_substring_regex(texts, self._specials)
            for row in pc.indices_nonzero(has_special_token).to_pylist():
                is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        tokenizer, cache = self._worker.value
        cache_indices = np.full(len(words) + 1, -1)
        word_indices = (
            pc.index_in(cache["words"], words).fill_null(len(words)).to_numpy()
        )
        cache_indices[word_indices] = np.arange(len(word_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        is_alpha = np.asarray(pc.match_substring_regex(words.take(misses), r"^ \pL+$"))
        alpha = misses[is_alpha]
        others = misses[~is_alpha]
        cache_indices[np.concatenate([alpha, others])] = len(word_indices) + np.arange(
            len(misses)
        )
        alpha = words.take(alpha)
        others = words.take(others)
        new_ids = [
            *_encode_words(tokenizer, alpha, self.is_wordwise),
            *_encode_words(tokenizer, others),
        ]
        all_ids = pa.concat_arrays([cache["ids"], *new_ids])
        all_words = pa.concat_arrays([cache["words"], alpha, others])
        if self.is_wordwise and all_words.nbytes <= _MAX_CACHE_BYTES:
            cache.update(words=all_words, ids=all_ids)
        return all_ids.take(cache_indices[:-1])


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array, concatenate: bool = False
) -> Iterator[pa.Array]:
    """Yield the token ids of each word, in batches.

    With ``concatenate``, encode each batch as a single string, which is faster, and fall back to
    pre-tokenized input if that string does not split back into the same number of words.
    """
    texts = words.to_numpy(zero_copy_only=False).tolist()
    for start in range(0, len(texts), _WORDS_PER_CALL):
        batch = texts[start : start + _WORDS_PER_CALL]
        if concatenate:
            encoding = tokenizer.encode("".join(batch), add_special_tokens=False)
        if not concatenate or encoding.word_ids[-1:] != [len(batch) - 1]:
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
        yield arrays.to_binary_array(np.array(encoding.ids, TOKEN), offsets)


def _preserves_word_boundaries(config: dict) -> bool:
    """Check whether a tokenizer config is known to never produce tokens that span words."""

    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return config[stage].get(steps_key, [config[stage]]) if config[stage] else []

    match get_steps("pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            splits_words = True
        case [
            {
                "type": "Split",
                "pattern": pattern,
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            splits_words = pattern == {"Regex": _WORD_SPLIT_PATTERN}
        case _:
            splits_words = False
    return (
        splits_words
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and not any(token["normalized"] for token in config["added_tokens"])
        and not config["model"].get("dropout")
    )
