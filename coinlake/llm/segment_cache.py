"""Token ids of text segments, kept by a worker so that each segment is encoded about once."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SEGMENTS = 400_000


def cut_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Segments of all texts in order, and the text of each.

    A segment is a run of spaces with what follows it, without its first space; one space is
    added in front of every text.  An empty or null text has no segments.
    """
    texts = pc.fill_null(texts, "")
    filled = pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0
    texts, mark = pc.binary_join_element_wise(" ", texts, ""), " "
    if pc.any(pc.match_substring(texts, "  ")).as_py():
        # Let an unused character take the place of each run's first space, and cut there.
        mark = next(c for c in map(chr, range(0xE000, 0xF900)) if not pc.any(pc.match_substring(texts, c)).as_py())
        texts = pc.replace_substring_regex(texts, " ( *)", mark + "\\1")
    lists = pc.split_pattern(texts, mark)
    owners = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    real = np.append(False, owners[1:] == owners[:-1])[:len(owners)] & filled[owners]
    return lists.flatten().filter(pa.array(real)), owners[real]


class SegmentCache:
    """Ids of the segments met so far, one after the other in a flat array.

    ``encode`` gives a list of ids for each segment, or all ids in one array and their number per
    segment.  When more than MAX_SEGMENTS are held, the less used half is let go.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]] | tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.places: dict[str, int] = {}
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)
        self.starts, self.uses = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _keep(self, places: np.ndarray) -> None:
        names = list(self.places)
        self.places = {names[old]: new for new, old in enumerate(places.tolist())}
        self.ids = self._gather(places)
        self.sizes, self.uses = self.sizes[places], self.uses[places]
        self.starts = np.cumsum(self.sizes) - self.sizes

    def _gather(self, places: np.ndarray) -> np.ndarray:
        sizes = self.sizes[places]
        return self.ids[np.repeat(self.starts[places] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]

    def find(self, segments: list[str]) -> np.ndarray:
        """Places of distinct segments; those not held are encoded."""
        if len(self.places) > MAX_SEGMENTS:
            self._keep(np.sort(np.argsort(-self.uses, kind="stable")[:MAX_SEGMENTS // 2]))
        new = [x for x in segments if x not in self.places]
        if new:
            found = self.encode(new)
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            if not isinstance(found, tuple):
                found = np.frombuffer(array("i", chain.from_iterable(found)), np.int32), np.fromiter(map(len, found), np.int64, len(new))
            self.ids, self.sizes = np.append(self.ids, found[0]), np.append(self.sizes, found[1])
            self.starts = np.cumsum(self.sizes) - self.sizes
            self.uses = np.append(self.uses, np.zeros(len(new), np.int64))
        places = np.fromiter(map(self.places.__getitem__, segments), np.int64, len(segments))
        self.uses[places] += 1
        return places

    def lengths(self, segments: list[str]) -> np.ndarray:
        """How many ids each of some distinct segments has."""
        places = self.find(segments)  # may change the sizes held
        return self.sizes[places]

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and the number of ids of each text."""
        segments, owners = cut_at_spaces(texts)
        encoded = segments.dictionary_encode()
        places = self.find(encoded.dictionary.to_pylist())[encoded.indices.to_numpy(zero_copy_only=False)]
        return self._gather(places), np.bincount(owners, self.sizes[places], len(texts)).astype(np.int64)
