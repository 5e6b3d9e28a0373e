"""Words and word shingles of whole Arrow batches as 64-bit hashes, for use inside tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Hashing takes about twenty times the size of the text in working memory.
_SLICE_BYTES = 2_000_000
_ROW_OVERHEAD_BYTES = 256
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch into runs of whole texts that hold about two megabytes each."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    _, starts = np.unique(np.cumsum(sizes) // _SLICE_BYTES, return_index=True)
    for start, end in pairwise([*starts.tolist(), len(texts)]):
        yield slice(start, end)


def hash_words(
    texts: pa.Array, normalise: Callable[[pa.Array], pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in reading order, and the index of the text that holds it.

    Words lie between ASCII white space. ``normalise`` sees each distinct spelling once, and a word that it empties is
    left out. A null text has no words.
    """
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = split.flatten().dictionary_encode()
    spellings = normalise(encoded.dictionary).cast(pa.binary())
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, spellings.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    spelling_of_word = encoded.indices.to_numpy()
    is_word = (pc.binary_length(spellings).to_numpy() > 0)[spelling_of_word]
    return (
        hashes[spelling_of_word[is_word]],
        pc.list_parent_indices(split).to_numpy()[is_word],
    )


def hash_shingles(
    words: np.ndarray, owners: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the text of every run of ``size`` words. A text with fewer words gives all of them as one."""
    hashes = words.copy()
    for step in range(1, size):
        head = hashes[:-step]
        extended = (head ^ (head >> 29)) * _ODD_MULTIPLIER + words[step:]
        np.copyto(head, extended, where=owners[step:] == owners[:-step])
    lengths = np.bincount(owners)
    last_start = np.cumsum(lengths) - np.minimum(lengths, size)
    is_start = np.arange(len(words)) <= last_start[owners]
    return hashes[is_start], owners[is_start]
