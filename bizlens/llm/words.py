"""Words and word n-grams of text batches as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit of the result depends on all of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(words: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def word_hashes(texts: pa.Array, form: Callable[[str], str] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a batch, and where each text's words start (one more entry than texts).

    Words are runs of characters other than ASCII white space; ``form`` may bring
    each to a common form first.  A null text has none.
    """
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "").cast(pa.large_string())))
    starts = words.offsets.to_numpy().astype(np.int64)
    coded = words.flatten().dictionary_encode()
    known = coded.dictionary.to_pylist()
    hashes = hash_words([form(x) for x in known] if form else known)[coded.indices.to_numpy()]
    blank = np.flatnonzero(np.diff(starts) == 1)  # a blank text comes back as one empty word
    blank = blank[pc.equal(pc.binary_length(words.flatten().take(pa.array(starts[blank]))), 0).to_numpy(zero_copy_only=False)]
    if len(blank):
        hashes = np.delete(hashes, starts[blank])
        gone = np.zeros(len(starts), np.int64)
        gone[blank + 1] = 1
        starts = starts - gone.cumsum()
    return hashes, starts


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``most`` bytes of text, so that memory does not depend on the texts' lengths.

    What Arrow keeps of earlier batches is given back after each, as the worker process outlives its task.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(ends // most)) + 1
        for start, end in zip(np.r_[0, cuts], np.r_[cuts, batch.num_rows], strict=True):
            if end > start:
                yield batch.slice(start, end - start)
        del batch
        pa.default_memory_pool().release_unused()


def word_grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words that start at each word; the last ones run out of words and mean nothing."""
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    turns = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    return mix(sum(padded[i:len(hashes) + i] * turns[i] for i in range(size)))


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """The distinct hashed ``size``-word shingles of each text; a shorter text is one shingle, a blank one has none."""
    hashes, starts = word_hashes(texts)
    turns = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    grams = word_grams(hashes, size)
    out = []
    for start, end in zip(starts[:-1], starts[1:], strict=True):
        if end - start >= size:
            out.append(np.unique(grams[start:end - size + 1]))
        else:
            out.append(mix((hashes[start:end] * turns[:end - start]).sum(keepdims=True) + np.uint64(size)) if end > start else hashes[:0])
    return out
