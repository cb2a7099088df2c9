"""The jobs over whole tables, from Parquet files to result columns, against plain Python on made-up rows."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from finmart.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
INSULTS = ["zonkhead", "brakkface", "dummkloss"]  # made up


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Two invented languages with copies, shared passages, insults, a long text and rows without text or letters."""
    rng, folder = random.Random(12), tmp_path_factory.mktemp("corpus")
    words = {"aa": [f"{a}{b}to" for a in "kmrtvs" for b in ("a", "elu", "iri")], "bb": [f"{a}ö{b}d" for a in "bgfhlj" for b in ("r", "ll", "åt")]}
    shared = " ".join(rng.choices(words["aa"], k=70))
    rows = {}
    for i in range(600):
        lang = "ab"[i % 2] * 2
        text = rng.choices(words[lang], k=rng.randrange(8, 120))
        if i % 6 == 0:
            text[3:3] = rng.sample(INSULTS, 2)
        rows[i] = (" ".join(text), lang)
    rows |= {700: (shared + " mato", "aa"), 701: ("kelu " + shared, "aa"), 702: rows[5], 703: rows[5], 704: (None, "aa"), 705: ("", None),
             706: ("12 € 🙂", None), 707: (" ".join(rng.choices(words["bb"], k=9000)), "bb")}
    docs = [(i, t, lang, "s", len(t or ""), "clash") for i, (t, lang) in rows.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, score string").write.parquet(
        f"{folder}/documents.parquet")
    toxic = {i: int(any(w in (t or "") for w in INSULTS)) for i, (t, _) in rows.items()}
    spark.createDataFrame([(i, 1, t) for i, t in toxic.items() if i % 5], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return str(folder), {i: t for i, (t, _) in rows.items()}, {i: lang for i, (_, lang) in rows.items()}, toxic


def test_languages_and_toxicity_of_held_out_documents(spark, corpus):
    folder, texts, langs, toxic = corpus
    found = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert found.keys() == texts.keys()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1 for i, r in found.items())
    assert all(found[i].lang_pred == (langs[i] if texts[i] else "und") for i in texts if i != 706) and found[706].lang_pred == "und"
    found = {r.doc_id: r for r in queries.toxic_documents(spark, folder).collect()}
    assert found.keys() == texts.keys()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and r.predicted == (r.score >= 0.7) for i, r in found.items())
    assert sum(found[i].predicted != toxic[i] for i in texts) <= 2


def test_passages_and_groups_of_whole_documents(spark, corpus):
    folder, texts, *_ = corpus
    first, split = {}, {i: WORD.findall(t or "") for i, t in texts.items()}
    for i, words in split.items():
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k:k + 50]), i)
    for r in queries.repeated_passages(spark, folder).collect():
        own = split[r.doc_id]
        gone = {k + j for k in range(len(own) - 49) if first[tuple(own[k:k + 50])] < r.doc_id for j in range(50)}
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    groups = {r.doc_id: r for r in queries.near_duplicates(spark, folder).collect()}
    assert {groups[i].component_id for i in (5, 702, 703)} == {5} and groups[704].fingerprint == "0" * 16
    assert groups[705].component_id == groups[704].component_id


def test_packed_pieces_hold_the_tokens_of_the_library(spark, corpus):
    folder, texts, *_ = corpus
    whole = Tokenizer.from_file(queries.tokenizer_path("byte_bpe_50k.json"))
    ids = {i: np.array([*whole.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in texts.items()}
    rows, places, ends = queries.packed_sequences(spark, folder).collect(), defaultdict(list), defaultdict(int)
    for r in rows:
        piece = ids[r.doc_id][r.start:r.start + r.length]
        assert len(piece) == r.length <= 2048 and r.ids_crc32 == zlib.crc32(piece.tobytes())
        places[r.sequence_id].append((r.offset, r.length))
        ends[r.doc_id] += r.length
    assert ends == {i: len(x) for i, x in ids.items()}
    for own in places.values():
        assert [a for a, _ in sorted(own)] == np.cumsum([0, *(n for _, n in sorted(own))])[:-1].tolist()
        assert sum(n for _, n in own) <= 2048
    assert len(places) <= sum(map(len, ids.values())) / 2048 * 1.02 + 1


def test_nearest_embeddings_leave_out_broken_vectors(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=5).tolist() for i in range(120)}
    odd = {200: None, 250: [None] * 5, 300: [float("nan")] * 5, 350: [float("inf")] * 5}
    spark.createDataFrame([*(vectors | odd).items()], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    x = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors.items()}
    expected = {(q, rank + 1, i, -s) for q in (0, 50, 100)
                for rank, (s, i) in enumerate(sorted((-int(x[q] @ v), i) for i, v in x.items() if i != q)[:5])}
    assert {tuple(r) for r in queries.nearest_embeddings(spark, str(tmp_path)).collect()} == expected


def test_pipeline_keeps_clean_documents_with_their_tokens(spark, corpus):
    folder, texts, _, toxic = corpus
    found = corpus_pipeline.run(spark, folder)
    rows = {}
    for r in found.collect():
        rows.setdefault(r.doc_id, {})[r.start] = np.frombuffer(r.ids, "<u4").tolist()
    assert not {702, 703, 704, 705, 706} & rows.keys()
    clean = {i for i in texts if i < 600 and not toxic[i]}
    assert len(clean - rows.keys()) <= 5 and sum(toxic[i] for i in rows) <= 2
    whole = Tokenizer.from_file(queries.tokenizer_path("byte_bpe_50k.json"))
    for i in (1, 707):
        ids = sum((rows[i][k] for k in sorted(rows[i])), [])
        assert ids[-1] == 0 and whole.decode(ids[:-1]) == texts[i]


def test_pipeline_of_an_empty_table(spark, corpus, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{corpus[0]}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
