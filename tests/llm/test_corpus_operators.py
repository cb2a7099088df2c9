"""Corpus operators against plain versions of the same rules, on small made-up texts with odd rows among them."""

import random
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from finmart.llm import (byte_tokens, components, fingerprints, language, packing, passages, piece_tokens, queries, sharding,
                         simhash, topk, toxicity, url_filter)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, score string, row int"


def words(rng, n, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = words(rng, 300)
    rows = {i: " ".join(words(rng, rng.randrange(1, 200))) for i in range(20, 60)}
    rows |= {1: " ".join(base), 2: " ".join(base), 3: " ".join(base[:299] + ["other"]), 4: None, 5: "", 6: " \t\n",
             7: "x", 8: "\n".join(words(rng, 30) + base[100:180] + words(rng, 30)), 9: "wörter " * 3000,
             10: "wörter " * 3000, 11: "é" * 5000, 12: "A b" + "C d " * 2}
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "clash", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def collected(df, key="id"):
    return {r[key]: r for r in df.collect()}


def simhash_of(text):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_comparing_all_pairs(docs, texts):
    prints, root = {i: simhash_of(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    found = collected(simhash.near_duplicate_groups(docs))
    assert {i: (r.fingerprint & (2 ** 64 - 1), r.component_id) for i, r in found.items()} == {
        i: (prints[i], root[i]) for i in texts}


@pytest.mark.parametrize("tile_rows", [None, 40])
def test_links_connect_all_near_fingerprints_across_tiles(spark, tile_rows):
    rng = np.random.default_rng(5)
    prints = rng.integers(-2 ** 63, 2 ** 63 - 1, 500)
    for flips in range(1, 5):
        prints = np.r_[prints, prints[flips * 20:flips * 20 + 20] ^ np.int64((1 << flips) - 1 << 14)]
    # Many fingerprints with the same bit counts have to be cut into parts.
    prints = np.unique(np.r_[prints, 0, -1, [1 << a | 1 << b for a in range(16) for b in range(a)]])
    bits = np.bitwise_count(prints.view(np.uint64)[:, None] ^ prints.view(np.uint64))
    root = np.arange(len(prints))
    while not np.array_equal(root, lower := np.where(bits <= 3, root, len(prints)).min(axis=1)):
        root = lower
    rows = spark.createDataFrame([(int(x), i) for i, x in enumerate(prints)], "fingerprint long, id long")
    found = components.connected_components(simhash.link_fingerprints(rows, 3, tile_rows)).collect()
    assert {r.node: r.root for r in found} == {i: r for i, r in enumerate(root.tolist()) if i != r}


def test_repeated_passages_equal_a_lookup_of_every_window(docs, texts):
    first, split = {}, {i: WORD.findall(t or "") for i, t in texts.items()}
    for i in sorted(split):
        for k in range(len(split[i]) - 49):
            first.setdefault(tuple(split[i][k:k + 50]), i)
    found = collected(passages.remove_repeated_passages(docs))
    for i, own in split.items():
        gone = {k + j for k in range(len(own) - 49) if first[tuple(own[k:k + 50])] < i for j in range(50)}
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_text) == (len(own), len(gone), kept)


def test_fingerprints_follow_edits(docs, texts):
    found = collected(fingerprints.fingerprint_edits(docs))
    order = sorted(texts, reverse=True)
    for i, k in zip(order, order[1:] + order[:1]):
        text, after = texts[i] or "", texts[k] or ""
        assert found[i].n_chars == len(text)
        assert 0 <= found[i].near_edited <= 1 and 0 <= found[i].near_next <= 1
        assert len(text) > 1 or found[i].near_edited == 1
    assert found[1].fingerprint == found[2].fingerprint and found[2].near_next == 1
    assert found[3].near_next > 0.8 > 0.3 > found[25].near_next


def test_fingerprints_of_texts_without_spaces_follow_insertions(spark):
    rng = random.Random(1)
    text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(2000))
    found = collected(fingerprints.fingerprint_edits(spark.createDataFrame(
        [(3, text), (2, "，" + text), (1, text[::-1])], "doc_id long, text string")))
    assert found[3].near_next > 0.8 > 0.2 > found[2].near_next


def test_fingerprint_rows_survive_missing_and_repeated_ids(spark):
    rows = spark.createDataFrame([(None, "a b c d"), (None, "e f"), (3, "g h i"), (3, "g h i"), (3, None)],
                                 "doc_id long, text string")
    assert fingerprints.fingerprint_edits(rows).count() == 5


def test_many_partitions_do_not_slow_the_plan_of_fingerprints(spark, docs):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 2000)
    try:
        many = spark.range(100_000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"))
        started = time.time()
        plan = fingerprints.with_next_text(many, "doc_id", "text")
        plan._jdf.queryExecution().executedPlan()
        assert time.time() - started < 5
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_shards_keep_the_limit(spark):
    rows = spark.createDataFrame([(i // 2 if i < 400 else 7, "x" * (i % 90)) for i in range(900)] + [
        (None, "y" * 5000), (1, None)], "doc_id long, text string")
    found = sharding.assign_shards(rows, 1000)
    sizes = found.groupBy("shard").agg(F.sum("n_bytes").alias("n"), F.count("*").alias("rows")).collect()
    assert sum(r.rows for r in sizes) == 902
    assert all(r.n <= 1000 or r.rows == 1 for r in sizes)
    shards = [r.shard for r in sizes]
    assert not any(a != b and a.startswith(b) for a in shards for b in shards)


def test_nearest_vectors_equal_sorting_all_scores(spark):
    rng = np.random.default_rng(1)
    values = {i: rng.integers(-3, 4, 6).tolist() for i in range(300)} | {i: [1] * 6 for i in range(300, 340)}
    vectors = spark.createDataFrame([*values.items(), (999, None)], "id long, values array<long>")
    found = topk.nearest_vectors(vectors, vectors.where("id % 50 = 0"), 5).collect()
    expected = set()
    for q in (i for i in values if i % 50 == 0):
        scores = sorted((-int(np.dot(values[q], v)), i) for i, v in values.items() if i != q)[:5]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in found} == expected


def test_lists_are_read_until_no_outsider_can_qualify():
    rng = np.random.default_rng(2)
    # Most of the weight lies in the first dimensions.
    rows = np.rint(rng.normal(size=(2000, 48)) * 400 * 0.7 ** np.arange(48))
    ids = rng.permutation(2000)
    q, r, score, read = topk.best_in_block(rows[:30], ids[:30], rows, ids, 5)
    exact = rows[:30] @ rows.T
    exact[np.arange(30), np.arange(30)] = -np.inf
    assert np.array_equal(score.reshape(30, 5), -np.sort(-exact, axis=1)[:, :5]) and np.array_equal(exact[q, r], score)
    assert read < 0.5


def test_url_rules(spark):
    urls = {0: "https://Sub.Example.NET/en/x?q=1", 1: "http://example.net/EN/", 2: "http://a.org/fr/1#x", 3: None,
            4: "no scheme", 5: "http://example.net", 6: "http://badexample.com/de/", 7: "http://example.com/de/a.net/",
            8: "x://y.com/a.net/b", 9: "http://é.org/fr/ü", 10: "http:///net/"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    found = collected(url_filter.filter_urls(pages, queries.URL_RULES))
    assert [found[i].rule for i in range(11)] == ["example.net/en/", "net/", "org/fr/", None, None, None, None,
                                                  "example.com/de/", None, "org/fr/", None]
    assert found[0].host == "sub.example.net" and found[0].path == "/en/x"
    assert [found[i].verdict for i in (0, 1, 3)] == ["allow", "block", "allow"]


def test_globs_equal_regular_expressions():
    rng, globs = random.Random(5), ["*a/b**", "**ab", "a*b*", "*", "ab/**/c", "a" * 70 + "*"]
    patterns = [re.compile(re.escape(g).replace(r"\*\*", ".*").replace(r"\*", "[^/]*"), re.S) for g in globs]
    subjects = ["".join(rng.choice("ab/c") for _ in range(rng.randrange(9))) for _ in range(300)] + ["a" * 75]
    found = url_filter.GlobSet(globs).match([s.encode() for s in subjects])
    assert found.tolist() == [[bool(p.fullmatch(s)) for p in patterns] for s in subjects]


def test_language_of_held_out_words(spark):
    rng = random.Random(2)
    vocabulary = {"aa": "kato miro sela tuvi rano".split(), "bb": "bröd gått hjälp fjäll sjö".split()}
    rows = [(i, " ".join(rng.choices(vocabulary[lang], k=12)), lang) for i in range(80) for lang in [("aa", "bb")[i % 2]]]
    model = language.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    signs = ["12 34 !", "€ × → 。。", "❤️ 🙂 👨‍👩‍👧", "१२३ ٤٥", "½ Ⅷ ①"]
    asked = spark.createDataFrame([(1, "KATO sela"), (2, "fjällsjö hjälpt"), (3, None), (5, "mirosela"), (6, "€ kato 12"),
                                   *enumerate(signs, 10)], "doc_id long, text string")
    found = {i: r.lang_pred for i, r in collected(language.identify_languages(asked, model)).items()}
    assert found == {1: "aa", 2: "bb", 3: "und", 5: "aa", 6: "aa"} | {i: "und" for i in range(10, 10 + len(signs))}


def test_small_languages_keep_their_words(spark, monkeypatch):
    monkeypatch.setattr(language, "ROWS_PER_LANGUAGE", 40)
    rows = [(i, f"grand{i} tale{i} mot", "aa") for i in range(200)] + [(999, "zyx", "bb")]
    model = language.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "zyx"), (2, "mot")], "doc_id long, text string")
    assert {i: r.lang_pred for i, r in collected(language.identify_languages(asked, model)).items()} == {1: "bb", 2: "aa"}


def test_maximal_segments():
    scores = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0])
    assert toxicity.maximal_segments(scores) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def test_segments_take_linear_time():
    scores = np.tile([1.0, -2.0, 3.0, -2.5], 250_000)
    begin = time.perf_counter()
    found = toxicity.maximal_segments(scores - np.arange(1_000_000) * 1e-9)
    assert len(found) > 1000 and time.perf_counter() - begin < 10
    rng = np.random.default_rng(1)
    for _ in range(200):
        scores = rng.integers(-4, 4, 12).astype(float)
        found = toxicity.maximal_segments(scores)
        # The best run of all is one of them, and so is the best on either side of it.
        best = max((scores[i:j].sum() for i in range(12) for j in range(i + 1, 13)), default=0)
        assert max((s for *_, s in found), default=0) == max(best, 0)
        assert all(a[1] <= b[0] for a, b in zip(found, found[1:]))


def test_toxic_passages_are_found(spark):
    rng = random.Random(4)
    # Made-up insults among neutral words.
    rows = [(i, " ".join(words(rng, 60) + (["zonko", "brakk"] if i % 4 == 0 else []) + words(rng, 20)), int(i % 4 == 0))
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    asked = spark.createDataFrame([(1, "w1 zonko, brakk! w2"), (2, "w1 w2 w3"), (3, None), (4, "")],
                                  "doc_id long, text string")
    found = collected(toxicity.score_toxicity(asked, model))
    assert found[1].score > 0.7 > 0.3 > max(found[i].score for i in (2, 3, 4))
    assert "w1 zonko, brakk! w2"[found[1].passages[0].start:found[1].passages[0].stop] == "zonko, brakk"


def test_packing_wastes_little_and_overlaps_nothing(spark):
    rng = random.Random(6)
    rows = [(i, 0, rng.choice([64, 64, 1, rng.randrange(1, 65)])) for i in range(2000)]
    placed = packing.pack_pieces(spark.createDataFrame(rows, "id long, piece int, length long"), 64).collect()
    sequences = {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 64
    assert len(placed) == 2000
    assert len(sequences) <= 1.01 * sum(n for _, _, n in rows) / 64 + 1


ODD_TEXTS = ["", " ", "  a  b\nc ", "a\t\tb", "Grüße 漢字 🙂", "a <|endoftext|>  b", "don't 123abc !!\n\n x", "a" * 400,
             "one two  three", "x\x1cy \x85 \u3000z", "trailing "]


def test_byte_ids_equal_the_tokenizer_file():
    from tokenizers import Tokenizer
    path = queries.tokenizer_path("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        found = byte_tokens.ByteTokenizer(file.read()).encode(ODD_TEXTS)
    whole = Tokenizer.from_file(path)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [
        whole.encode(t, add_special_tokens=False).ids for t in ODD_TEXTS]


def test_long_texts_are_cut_with_the_short_piece_first(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g"), (2, None)], "doc_id long, text string")
    found = byte_tokens.tokenize_pieces(docs, queries.tokenizer_path("byte_bpe_50k.json"), 3).collect()
    assert [(r.id, r.piece, r.start, r.length) for r in sorted(found)] == [
        (1, 0, 0, 2), (1, 1, 2, 3), (1, 2, 5, 3), (2, 0, 0, 1)]


def test_piece_ids_equal_the_model_and_decode_back():
    import sentencepiece
    with open(queries.tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    ours, theirs = piece_tokens.PieceTokenizer(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    found = ours.encode(ODD_TEXTS)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == theirs.encode(ODD_TEXTS)
    assert [ours.decode(x) for x in found] == ODD_TEXTS
    cut = ours.encode(["a 🧿"])[0][:-4]
    assert ours.decode(cut).startswith("a ") and ours.decode(cut).endswith("\ufffd")


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    vectors = spark.createDataFrame([], "id long, values array<long>")
    for found in (simhash.near_duplicate_groups(docs), passages.remove_repeated_passages(docs),
                  fingerprints.fingerprint_edits(docs), sharding.assign_shards(docs, 10),
                  topk.nearest_vectors(vectors, vectors, 5),
                  language.identify_languages(docs, language.train_language_model(docs)),
                  toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels)),
                  packing.pack_pieces(spark.createDataFrame([], "id long, piece int, length long"))):
        assert found.count() == 0
