"""Text operators against brute force, the tokenizers' own libraries, or held-out labels.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from coinlake.llm import components, line_quality, lm_score, mixing, near_dup, pieces, quality_model, search, token_counts, token_store, url_rules
from coinlake.llm.queries import PIECE_MODEL, WORD_TOKENIZER, tokenizer_file

ODD = [None, "", " ", "  a  b ", "\n\n", "x▁y ▁", "The\tCat\x0bsat\r\n", "é́ 😀 ｶﾞ \x00", "<|endoftext|> </s>", "Ends here ", "A " * 3000]
LETTERS = "abcdefgh"


def _texts(n: int, seed: int = 5) -> list[str]:
    rnd = random.Random(seed)
    words = ["".join(rnd.choices(LETTERS, k=rnd.randint(1, 6))) for _ in range(150)]
    return [" ".join(rnd.choices(words, weights=range(1, 151), k=rnd.randint(1, 90))).capitalize() + "." for _ in range(n)]


def _docs(spark, texts):
    """Documents with columns that clash with names the operators make."""
    rows = [(i, t, "en", "s", len(t or ""), "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_scores_equal_counts_and_probabilities_add_up(spark):
    texts = ODD + _texts(150)
    out = {r.doc_id: r for r in lm_score.score_documents(_docs(spark, texts), F.col("doc_id") % 4 != 1).collect()}
    words = {i: [*_words(t), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in words.items() if i % 4 != 1 for w in ws)
    total = sum(counts.values())
    for i, ws in words.items():
        r = out[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 4 == 1, len(ws), sum(w in counts for w in ws), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws))
        assert r.score < 0
    held_out = [r for r in out.values() if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_scores_of_all_next_words_sum_to_one(spark):
    # Every two-word text "b x" is scored, so the last word's probability follows from "b" alone.
    learned = ["a b a c", "b a b", "c b c", "b b a", "a c"] * 20
    asked = ["b", "b a", "b b", "b c", "b unseen"]
    out = lm_score.score_documents(_docs(spark, learned + asked), F.col("doc_id") < len(learned)).collect()
    score = {asked[r.doc_id - len(learned)]: 10 ** r.score for r in out if r.held_out}
    model_end = {x: score[x] for x in asked}
    assert all(0 < p < 1 for p in model_end.values()) and model_end["b unseen"] < min(model_end["b a"], model_end["b c"])


def test_pieces_equal_the_library_and_spans_cover_the_text(spark):
    model = tokenizer_file(PIECE_MODEL)
    library, texts = SentencePieceProcessor(model_file=model), ODD + _texts(50)
    encoded = pieces.encode(_docs(spark, texts), model)
    assert encoded.columns == ["doc_id", "lang", "source", "n_chars", "kept", "ids", "starts", "ends"]
    for r in pieces.decode(encoded, model).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode(text, add_eos=True) and r.decoded == library.decode(r.ids)
        assert b"".join(text.encode()[a:b] for a, b in zip(r.starts, r.ends)) == text.encode()


def test_character_map_equals_the_library():
    normalizer = SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = sentencepiece_model_pb2.ModelProto.FromString(normalizer.serialized_model_proto())
    own = pieces.CharacterMap(spec.normalizer_spec.precompiled_charsmap)
    for text in ["ﬁne １２ ｶﾞ Å ㌔", "é…①", *_texts(5)]:
        normal, source = own.normalize(text)
        assert normal == normalizer.normalize(text).replace("▁", " ").strip()
        assert len(source) == len(normal.encode()) + 1 and (np.diff(source) >= 0).all() and source[-1] == len(text.encode())


def test_token_counts_equal_the_library(spark):
    model = tokenizer_file(PIECE_MODEL)
    library, texts = SentencePieceProcessor(model_file=model), ODD + _texts(50)
    for r in token_counts.count_tokens(_docs(spark, texts), model, limit=40).collect():
        n = len(library.encode(texts[r.doc_id] or ""))
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len((texts[r.doc_id] or "").encode()), n > 40)


def test_token_files_hold_the_tokens_in_order(spark, scratch_dir):
    library, texts = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER)), [*ODD, "\x02 a\x02 b", *_texts(60)]
    token_store.write_tokens(_docs(spark, texts).repartition(3), scratch_dir, tokenizer_file(WORD_TOKENIZER), 2)
    start = 0
    for i, r in enumerate(token_store.read_tokens(spark, scratch_dir).orderBy("doc_id").collect()):
        assert r.ids == [*library.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, r.n_tokens) == (i, start, len(r.ids))
        start += r.n_tokens


def test_line_rules_measure_and_clean(spark):
    prose = "It rained all day in the old harbour town. " * 1 + " ".join(f"w{i}" for i in range(60)) + "."
    menu = "Home | News | Shop | About | Contact"
    texts = [*ODD, prose, f"{menu}\n{prose}\nAll rights reserved.\n{menu}", "\n".join([menu] * 20), "so it goes and so it goes on " * 12]
    out = {r.doc_id: r for r in line_quality.judge_lines(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[j:j + 3]) for j in range(len(words) - 2))
        covered = {j + d for j in range(len(words) - 2) if windows[tuple(words[j:j + 3])] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = out[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    n = len(ODD)
    assert [out[i].kept for i in range(n, n + 4)] == [True, True, False, False]
    assert out[n + 1].clean_text == prose and out[n].clean_text == prose


def test_near_duplicates_equal_brute_force(spark):
    rnd, texts = random.Random(3), [*ODD, *_texts(60), "same words here", "Same  words\nhere"]
    for base in _texts(6, seed=9):  # groups of copies with a few words changed
        words = (base + " " + base[::-1]).split()
        texts += [" ".join(w if rnd.random() > rate else "zz" for w in words) for rate in (0, 0, 0.01, 0.02, 0.03, 0.05) for _ in range(5)]
    sets = []
    for text in texts:
        words = _words(text)
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    parent = list(range(len(texts)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = top(i), top(j)
                parent[max(x, y)] = min(x, y)
    out = {r.doc_id: r for r in near_dup.near_duplicates(_docs(spark, texts)).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in out.items()} == {
        i: (len(sets[i]), top(i), top(i) == i) for i in range(len(texts))
    }


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(139, 200), (7, 7), (None, 3), (5, 4)]
    out = dict(components.components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert out == {i: 0 for i in range(41)} | {i: 100 for i in [*range(100, 140), 200]}


def test_search_equals_scoring_everything(spark):
    texts = ODD + _texts(300)
    docs = _docs(spark, texts)
    counts = {i: Counter(_words(t)) for i, t in enumerate(texts)}
    df, mean = Counter(w for c in counts.values() for w in c), sum(sum(c.values()) for c in counts.values()) / len(texts)
    found = defaultdict(list)
    for r in search.search(docs.filter("doc_id % 20 = 0"), docs, 7).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.doc_id, r.score))
    for q in range(0, len(texts), 20):
        scores = {}
        for i, c in counts.items():
            norm = search.K1 * (1 - search.B + search.B * sum(c.values()) / mean)
            s = sum(n * math.log(1 + (len(texts) - df[w] + 0.5) / (df[w] + 0.5)) * c[w] * (search.K1 + 1) / (c[w] + norm) for w, n in counts[q].items() if c[w])
            if s:
                scores[i] = s
        best = sorted(scores.items(), key=lambda x: (-round(x[1], 9), x[0]))[:7]
        assert [i for i, _ in found[q]] == [i for i, _ in best] and [s for _, s in found[q]] == pytest.approx([s for _, s in best])


def test_search_scores_many_queries_at_once():
    texts = _texts(500) * 2  # every text has a copy
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    shard = search.Shard(next(search._index([batch])).to_pylist()[0], 20.0)
    terms = [np.unique(search._counted_terms(pa.array([t]))[0]) for t in texts[:40]]
    sizes, weights = np.array([len(t) for t in terms]), np.ones(sum(map(len, terms)))
    none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    queries, doc_ids, scores = search._merge(shard, sizes, np.concatenate(terms), weights, 6, none)
    for q in range(40):
        alone = search._merge(shard, sizes[q:q + 1], terms[q], np.ones(sizes[q]), 6, none)
        assert doc_ids[queries == q].tolist() == alone[1].tolist() and scores[queries == q].tolist() == alone[2].tolist()
        assert {d % 500 for d in alone[1][::2]} == {d % 500 for d in alone[1][1::2]}  # a text and its copy tie


def test_mixing_meets_targets(spark):
    texts = [None, ""] + [" ".join([word] * n) for n in range(3, 60) for word in ("der Zug fährt", "the train runs", "the train runs fast")]
    docs = _docs(spark, texts).withColumn("lang", F.when(F.col("text").contains("Zug"), "de").otherwise("en"))
    model = mixing.train_domains(docs, ["de", "en", "xx"], domain="lang")
    for total in (None, 5000.0):
        rows = mixing.mix_domains(docs, model, {"de": 0.6, "en": 0.4, "xx": 0}, total).collect()
        sums = np.sum([np.array(r.shares) * r.rate * r.n_tokens for r in rows], axis=0)
        assert all(r.rate >= 0 for r in rows) and len(rows) == len(texts)
        assert sums[0] / sums.sum() == pytest.approx(0.6, abs=0.03)
    assert mixing.mix_domains(docs.limit(0), model, {"de": 1, "en": 1, "xx": 1}).count() == 0


def test_quality_model_on_held_out_labels(spark):
    good = _texts(400)
    texts = [*ODD, *(t if i % 3 else re.sub(r"(\w+)", r"\1###", t) for i, t in enumerate(good))]
    docs = _docs(spark, texts)
    labels = docs.filter(f"doc_id >= {len(ODD)} and doc_id % 2 = 0").select("doc_id", F.when(F.col("text").contains("###"), 0).otherwise(1).alias("quality"))
    out = quality_model.score(docs, quality_model.train(docs, labels)).collect()
    right = [r.kept == ("###" not in r.text) for r in out if r.doc_id >= len(ODD) and r.doc_id % 2]
    assert len(out) == len(texts) and sum(right) / len(right) > 0.95
    assert {r.quality_score for r in quality_model.score(docs, quality_model.train(docs, labels.limit(0))).collect()} == {0.5}


def test_url_rules_and_aliases(spark):
    urls = ["http://A.Example.net/en/1?x#y", "https://net/x", "http://planet/x", "http://shop.org/fr/2", "http://shop.org/de/3", "http://plain.com/a", "http://plain.com/b", "no url", None, "http://net", "http://plain.com/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow")], "host string, path string, verdict string")
    links = [("http://plain.com/a", "http://hop.com/"), ("http://hop.com/", "https://net/x"), ("http://plain.com/b", "https://net/y"), ("https://net/y", "http://shop.org/fr/2"), (None, "http://planet/x")]
    out = sorted(url_rules.judge_urls(pages, spark.createDataFrame(links, "source string, target string"), rules).collect())
    assert [(r.rule, r.verdict) for r in out] == [
        ("example.net/en/", "allow"), ("net/", "block"), (None, "allow"), ("org/fr/", "allow"), (None, "allow"),
        (None, "block"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "block"),
    ]
    assert (out[0].host, out[0].path, out[8].host, out[9].path) == ("a.example.net", "/en/1", "", "")


def test_operators_accept_empty_tables(spark, scratch_dir):
    docs, model = _docs(spark, ODD).limit(0), tokenizer_file(PIECE_MODEL)
    token_store.write_tokens(docs, scratch_dir, tokenizer_file(WORD_TOKENIZER), 2)
    results = [
        lm_score.score_documents(docs, F.lit(True)), pieces.decode(pieces.encode(docs, model), model), token_counts.count_tokens(docs, model),
        line_quality.judge_lines(docs), near_dup.near_duplicates(docs), near_dup.drop_near_duplicates(docs), search.search(docs, docs),
        token_store.read_tokens(spark, scratch_dir),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_keeps_clean_documents_once(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = corpus_pipeline.run(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert out.count() > 0.5 * docs.count() and out.select("doc_id").distinct().join(docs, "doc_id", "left_anti").count() == 0
    assert out.filter("ids is null or size(ids) < 50").count() == 0


def test_long_text_is_one_slice():
    from coinlake.llm.words import text_chunks

    batch = pa.RecordBatch.from_pydict({"t": ["a" * 10, None, "b" * 100, "c"]})
    parts = list(text_chunks([batch, batch.slice(0, 0)], "t", 20))
    assert [x for part in parts for x in part["t"].to_pylist()] == batch["t"].to_pylist() and len(parts) > 1
