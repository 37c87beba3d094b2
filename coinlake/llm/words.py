"""Words of whole texts as arrays, and storage helpers shared by the text operators.

A word is a run of characters other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

LIBC = ctypes.CDLL(None)


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` under ``folder`` and read it back.

    The written table ends the lineage: work that follows restarts from these files when an
    executor is lost, and random or order-dependent values in them stay as they are.
    """
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give back memory that Arrow and the C library hold in reserve after large arrays."""
    pa.default_memory_pool().release_unused()
    if hasattr(LIBC, "malloc_trim"):
        LIBC.malloc_trim(0)


def text_chunks(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``max_bytes`` of text, so that the memory of a task
    does not depend on the length of the texts.  A longer text is a slice of its own.

    At the end, memory held in reserve is given back: workers stay for later tasks."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
    release_memory()


@dataclass(frozen=True)
class Words:
    """All words of some texts in order: ``ids`` index ``vocabulary``, ``counts`` are per text."""

    ids: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every distinct word, the same in every process."""
        if not len(self.vocabulary):
            return np.zeros(0, np.uint64)
        return pd.util.hash_array(self.vocabulary.to_numpy(zero_copy_only=False), categorize=False)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts into words; a null text has none.  ``lower`` lower-cases A-Z only."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = lists.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    owners = pc.list_parent_indices(lists).filter(real).to_numpy(zero_copy_only=False)
    encoded = flat.filter(real).dictionary_encode()
    return Words(
        ids=encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64),
        counts=np.bincount(owners, minlength=len(texts)),
        vocabulary=encoded.dictionary,
    )


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit of the result depends on every bit given."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
