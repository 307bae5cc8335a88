"""Words and word shingles of UTF-8 texts, hashed in whole Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_MULTIPLIERS = np.random.default_rng(20_011).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def texts_of(column: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow column as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased; none for a null text."""
    return text.lower().split() if text else []


def coded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Words between ASCII white space, each different one made a Python object only once.

    Returns the number of words of each text, the code of every word of one
    text after the other, and the words by code.
    """
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    owners, codes = pc.list_parent_indices(words).to_numpy(), coded.indices.to_numpy()
    distinct = coded.dictionary.cast(pa.binary()).to_pylist()
    if b"" in distinct:  # from white space at the ends of a text
        held = codes != distinct.index(b"")
        owners, codes = owners[held], codes[held]
    return np.bincount(owners, minlength=len(texts)), codes, distinct


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any range of the result is a random share of them."""
    values = (values ^ (values >> np.uint64(31))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(29))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(32))


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingles_of(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words.

    A text with fewer words gives one shingle of all its words, one without
    words gives none.
    """
    hashes = hash_words(words_of(text))
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    runs = len(hashes) - width + 1
    total = np.full(runs, width, np.uint64)
    for i in range(width):
        total = (total ^ (total >> np.uint64(30))) * _MULTIPLIERS[2 + i % 60] + hashes[i : i + runs]
    return np.unique(mix(total))


def slices(batch: pa.RecordBatch, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces of about ``most_bytes``, to bound what Python objects take."""
    rows = max(1, int(batch.num_rows * most_bytes / max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
