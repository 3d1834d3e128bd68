"""Build word shingle sets as sorted arrays of 64-bit hashes and compare them within a tile."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from capshare.llm.arrays import sorted_distinct

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BITS_PER_DIFFERENCE = 8


def _hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    n_ngrams = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(n_ngrams, np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + n_ngrams]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes.view(np.int64)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct hashes of each text's `width`-word shingles.

    A text with fewer words forms a single shingle. Words are split on ASCII whitespace, and only
    ASCII letters are lowercased.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
    )
    word_hashes = vocab_hashes[words.indices.to_numpy()]
    text_indices = tokens.value_parent_indices().filter(is_word).to_numpy()

    ngram_hashes = _hash_ngrams(word_hashes, width)
    shingle_sets = []
    for start, end in pairwise(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()
    ):
        if end - start >= width:
            shingle_sets.append(sorted_distinct(ngram_hashes[start : end - width + 1]))
        else:
            shingle_sets.append(
                _hash_ngrams(word_hashes[start:end], max(end - start, 1))
            )
    return shingle_sets


def build_bitmap_signature(shingles: np.ndarray, threshold: Fraction) -> bytes:
    """Build a bitmap signature in which each shingle toggles one bit.

    The Hamming distance between two signatures is a lower bound on the size of their sets'
    symmetric difference. The width is a power of two, sized for the largest difference that a
    similar set can have.
    """
    max_diff = (
        len(shingles)
        * (threshold.denominator - threshold.numerator)
        // threshold.numerator
    )
    n_bits = max(128, 1 << (BITS_PER_DIFFERENCE * max_diff).bit_length())
    toggle_counts = np.bincount(shingles & (n_bits - 1), minlength=n_bits)
    return np.packbits(toggle_counts.astype(np.uint8) & 1).tobytes()


def is_similar(overlap, size_sum, threshold: Fraction):
    """Check the Jaccard threshold using integer arithmetic. Accepts scalars or arrays."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def find_candidate_matches(
    sizes: np.ndarray, bitmaps: Sequence[bytes], labels: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set's index in a tile with the earlier sets that pass the size and bitmap filters.

    Candidates are ordered by Hamming distance, closest first. Sets with the same label are already
    connected and are skipped; the caller may merge labels between iterations.
    """
    n_words = min(map(len, bitmaps)) // 8
    unfolded = (np.frombuffer(bits, np.uint64).reshape(-1, n_words) for bits in bitmaps)
    folded = np.array([np.bitwise_xor.reduce(bits) for bits in unfolded])
    for i in range(1, len(sizes)):
        candidates = np.flatnonzero(labels[:i] != labels[i])
        distances = np.bitwise_count(folded[candidates] ^ folded[i]).sum(
            axis=1, dtype=np.int64
        )
        size_sum = sizes[candidates] + sizes[i]
        max_overlap = np.minimum(
            (size_sum - distances) // 2, np.minimum(sizes[candidates], sizes[i])
        )
        may_match = is_similar(max_overlap, size_sum, threshold)
        if may_match.any():
            yield i, candidates[may_match][
                np.argsort(distances[may_match], kind="stable")
            ]


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted sets. A stable sort merges the two sorted runs."""
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    return int(np.count_nonzero(merged[1:] == merged[:-1]))


def find_similar_pairs(
    shingle_sets: Sequence[np.ndarray],
    labels: np.ndarray,
    threshold: Fraction,
    every_link: bool,
) -> Iterator[tuple[int, int, float]]:
    """Yield the similar pairs in a tile with their Jaccard similarity.

    Unless `every_link` is set, yield only enough pairs to produce the same connected components.
    """
    labels = labels.copy()
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    bitmaps = [build_bitmap_signature(shingles, threshold) for shingles in shingle_sets]
    for i, candidates in find_candidate_matches(sizes, bitmaps, labels, threshold):
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            overlap = intersection_size(shingle_sets[i], shingle_sets[j])
            size_sum = sizes[i] + sizes[j]
            if is_similar(overlap, size_sum, threshold):
                yield i, j, overlap / (size_sum - overlap)
                if not every_link:
                    labels[labels == labels[j]] = labels[i]
                    candidates = candidates[labels[candidates] != labels[i]]
