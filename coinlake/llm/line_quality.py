"""Quality rules that clean a text line by line before they judge it.

A line fails if it is navigation (short items between separators), boilerplate (a short line with
a stock phrase of web pages or licences), mostly symbols, shouted, or not punctuated like prose.
Failed lines are removed.  A document is rejected if it fails the base rules (too few words, or
too many of them in repeated passages) or if the removed lines held too many of its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.llm.words import Words, mix, split_words, text_chunks

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_PERCENT = 50
MAX_BOILERPLATE_WORDS = 30
WINDOW = 3  # words
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\f\r"

ENDINGS = tuple(".!?…:;,)]}\"'”’»`。！？")
SEPARATORS = re.compile(r" [|»›·•>] ")
SYMBOL = re.compile(f"[{SYMBOLS}]")
BOILERPLATE = re.compile(
    r"all rights reserved|cookie policy|accept cookies|privacy policy|terms of (?:use|service)|enable javascript"
    r"|subscribe to our|sign up for our|share this (?:page|article)|click here|skip to (?:main )?content"
    r"|(?:licensed|released) under|lorem ipsum",
    re.IGNORECASE,
)

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, n_removed_lines bigint, clean_text string"
)


def line_fails(line: str, n_words: int) -> bool:
    """Whether a line with words is to be removed."""
    if 4 * len(SEPARATORS.findall(line)) >= n_words > 2:
        return True
    if 2 * len(SYMBOL.findall(line)) >= n_words > 2 or n_words <= MAX_BOILERPLATE_WORDS and BOILERPLATE.search(line):
        return True
    if n_words < 5:
        return False
    return line.isupper() or ". " not in line and not line.rstrip(WHITE_SPACE).endswith(ENDINGS)


def repeated_words(words: Words) -> np.ndarray:
    """Per text, the words inside windows of three words that occur twice or more in the text."""
    owners = np.repeat(np.arange(len(words.counts)), words.counts)
    n = len(words.ids) - WINDOW + 1
    if n < 1:
        return np.zeros(len(words.counts), np.int64)
    keys = owners[:n].astype(np.uint64)
    hashes = words.hashes()[words.ids]
    for i in range(WINDOW):
        keys = mix(keys + hashes[i:n + i])
    starts = np.flatnonzero(owners[:n] == owners[WINDOW - 1:])
    _, place, uses = np.unique(keys[starts], return_inverse=True, return_counts=True)
    repeated = starts[uses[place] > 1]
    covered = np.zeros(len(words.ids), bool)
    for i in range(WINDOW):
        covered[repeated + i] = True
    return np.bincount(owners[covered], minlength=len(words.counts))


def _clean(text: str) -> tuple[int, int, int, str]:
    """Repeated lines, failed lines, words in these, and the text without them."""
    seen, kept = set(), []
    repeated = failed = lost = 0
    for line in text.split("\n"):
        # Bytes split at ASCII white space alone.
        n_words = len(line.encode().split())
        if n_words:
            repeated += line in seen
            seen.add(line)
            if line_fails(line, n_words):
                failed, lost = failed + 1, lost + n_words
                continue
        kept.append(line)
    return repeated, failed, lost, "\n".join(kept) if failed else text


def judge_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with measures of each text, ``kept`` and ``clean_text``.

    ``n_words`` and ``word_chars`` count words and their characters, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier one, and
    ``n_repeat_words`` words in three-word windows found twice or more.  ``base_failed`` means
    fewer than 50 words, or more than half of them repeated.  ``clean_text`` is the text without
    its failed lines.

    A null text counts as empty and fails.  Repeated rows are judged one by one.  Columns of
    ``docs`` named like a measure are replaced; an empty table gives an empty result.
    """
    new = [part.split()[0] for part in MEASURES.split(", ")]
    passed = docs.drop(*new)
    columns = passed.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "_text"):
            texts = pc.fill_null(batch["_text"], "")
            words = split_words(texts)
            size = len(texts)
            owners = np.repeat(np.arange(size), words.counts)
            letters = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)
            repeated = repeated_words(words)
            duplicates, failed, lost, clean = zip(*map(_clean, texts.to_pylist()))
            base_failed = (words.counts < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words.counts)
            measures = [
                words.counts,
                np.bincount(owners, letters[words.ids], size).astype(np.int64),
                pc.count_substring_regex(texts, f"[{SYMBOLS}]").cast(pa.int64()),
                np.array(duplicates, np.int64),
                repeated,
                base_failed,
                ~base_failed & (100 * np.array(lost) <= MAX_LOST_PERCENT * words.counts),
                np.array(failed, np.int64),
                pa.array(clean, pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), *(x if isinstance(x, pa.Array) else pa.array(x) for x in measures)],
                [*columns, *new],
            )

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in passed.schema), MEASURES])
    return docs.select(*[F.col(f"`{c}`") for c in columns], F.col(text).alias("_text")).mapInArrow(run, schema)
