"""Word shingling, min-max hash LSH banding, and exact Jaccard comparison within a block of sets."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillsight.functions.draws import SEED
from tillsight.llm import arrays

VALUES_PER_BAND = 6

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_SHINGLE_BATCH_SIZE = 2048


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``shingle_size``-word shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_size`` words yields one shingle; a blank or null text yields none.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    offsets = arrays.lengths_to_offsets(
        pc.list_value_length(words).fill_null(0).to_numpy()
    )
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    word_hashes = word_hashes.take(encoded.indices.to_numpy())
    shingle_hashes = np.zeros(max(len(word_hashes) - shingle_size + 1, 0), np.uint64)
    for position in range(shingle_size):
        shingle_hashes += word_hashes[position : position + len(shingle_hashes)]
        shingle_hashes *= _HASH_MULTIPLIER
        shingle_hashes ^= shingle_hashes >> np.uint64(32)

    def build_shingle_set(start: int, end: int) -> np.ndarray:
        if end - start < shingle_size:
            text_hash = (
                [xxhash.xxh3_64_intdigest(word_hashes[start:end])]
                if end > start
                else []
            )
            return np.array(text_hash, np.uint64)
        sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
        return sorted_hashes[arrays.run_offsets(sorted_hashes)[:-1]]

    return [build_shingle_set(start, end) for start, end in pairwise(offsets.tolist())]


class MinMaxBands:
    """LSH band keys from a set's minimum and maximum under each permutation (Ji et al., 2013).

    Each value collides with probability equal to the Jaccard similarity, so half the permutations
    of plain MinHash suffice. The two are slightly negatively correlated and go to different bands,
    which reduces false negatives. The band count is chosen so that two sets with similarity
    ``threshold`` share no key with probability at most ``miss_rate``.
    """

    def __init__(self, threshold: float, miss_rate: float, seed: int = SEED) -> None:
        band_miss_rate = max(1 - threshold**VALUES_PER_BAND, miss_rate)
        n_band_pairs = math.ceil(math.log(miss_rate) / math.log(band_miss_rate) / 2)
        rng = np.random.default_rng(seed)
        self.permutations = (
            rng.integers(2**32, size=n_band_pairs * VALUES_PER_BAND, dtype="u4") | 1
        )
        self._mixers = (
            rng.integers(2**64, size=(2 * n_band_pairs, VALUES_PER_BAND), dtype="u8")
            | 1
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signature of a non-empty set: all minima followed by all maxima."""
        minima, maxima = [], []
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
            permuted = np.multiply.outer(self.permutations, batch)
            minima.append(permuted.min(axis=1))
            maxima.append(permuted.max(axis=1))
        return np.concatenate([np.minimum.reduce(minima), np.maximum.reduce(maxima)])

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one key per band, or no keys for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        bands = self.signature(shingles).reshape(self._mixers.shape)
        return (bands * self._mixers).sum(axis=1).view(np.int64)


def group_similar_sets(sets: pa.ChunkedArray, threshold: Fraction) -> np.ndarray:
    """Label each set in a block with the smallest index in its connected component.

    Two sets are adjacent if their exact Jaccard similarity is at least ``threshold``.
    """
    shingles, offsets = arrays.values_and_offsets(sets)
    sizes = np.diff(offsets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(arrays.run_offsets(shingles[order]))
    postings = np.repeat(np.arange(len(sets)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    posting_offsets = arrays.lengths_to_offsets(doc_freqs)

    intersection = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(doc_freqs), _SHINGLE_BATCH_SIZE):
        batch_freqs = doc_freqs[start : start + _SHINGLE_BATCH_SIZE]
        col_indices = np.repeat(np.arange(len(batch_freqs)), batch_freqs)
        incidence = np.zeros((len(sets), len(batch_freqs)), np.float32)
        incidence[
            postings[posting_offsets[start] :][: len(col_indices)], col_indices
        ] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = sizes[:, None] + sizes - intersection
    adjacency = threshold.denominator * intersection >= threshold.numerator * union

    labels = np.arange(len(sets))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
