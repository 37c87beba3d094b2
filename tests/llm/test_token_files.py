"""Token files against the tokenizer's own ids, and what a selective reader finds in them."""

from __future__ import annotations

import os
import random
import zlib
from glob import glob

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from coinlake.llm import queries, token_store


def test_encoding_equals_the_library_on_hostile_texts():
    # Made-up texts: words, punctuation, marks and special strings in any order.
    parts = ["word", "Word", ",", ".", ",.", "é", "é", " ", "  ", "\n", "'s", "don't", "1,000.5", "\x02", "<|endoftext|>", "x" * 300, "ß", "中", "a.b,c", "İ"]
    rnd = random.Random(4)
    texts = ["", *("".join(rnd.choices(parts, k=rnd.randint(1, 12))) for _ in range(3000))]
    with open(queries.tokenizer_file(queries.WORD_TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    tokenizer, library = token_store.WordTokenizer(definition), Tokenizer.from_str(definition)
    assert tokenizer.parts_words and tokenizer.plain_words
    for start in range(0, len(texts), 50):  # small batches, since one special string changes the way of a whole batch
        some = texts[start:start + 50]
        ids, counts = tokenizer.encode(pa.array(some))
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [library.encode(t, add_special_tokens=False).ids for t in some]


def test_digests_follow_from_the_files_and_files_can_be_read_in_parts(spark, scratch_dir):
    docs = [(i, None if i % 50 == 0 else f"some text {i}, " * (i % 40)) for i in range(3000)]
    spark.createDataFrame(docs, "doc_id bigint, text string").repartition(7).write.parquet(f"{scratch_dir}/documents.parquet")
    library, start = Tokenizer.from_file(queries.tokenizer_file(queries.WORD_TOKENIZER)), 0
    out = {r.doc_id: r for r in queries.document_token_files(spark, scratch_dir).collect()}
    for i, text in docs:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(out[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)

    token_store.write_tokens(spark.createDataFrame(docs, "doc_id bigint, text string"), f"{scratch_dir}/files", queries.tokenizer_file(queries.WORD_TOKENIZER), 2)
    files = [pq.ParquetFile(f).metadata for f in glob(os.path.join(scratch_dir, "files/tokens/*.parquet"))]
    columns = [f.row_group(g).column(c) for f in files for g in range(f.num_row_groups) for c in range(f.num_columns)]
    assert columns and all(c.has_offset_index and c.has_column_index for c in columns if c.path_in_schema == "doc_id")
    assert all(c.total_uncompressed_size <= token_store.ROW_GROUP_BYTES * 1.5 for c in columns)
    assert all({"RLE_DICTIONARY", "DELTA_BINARY_PACKED"} & set(c.encodings) for c in columns if c.path_in_schema.startswith("ids"))
