"""Best-fit packing, vector codes and word search against plain versions; all texts and vectors are made up for the tests."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sparkstats.llm.best_fit import best_fit, packed_whole
from sparkstats.llm.encoding import Encoder, encoder, tokenizer_file
from sparkstats.llm.lexical_search import search_documents
from sparkstats.llm.packing import packed_documents
from sparkstats.llm.tables import stored_by_few
from sparkstats.llm.token_files import read_documents, write_token_table
from sparkstats.llm.vector_codes import NearestEntries, compressed_vectors

WORDS = "The quick brøwn fox, jumps over 12 lazy dogs!\nÜber straße  naïve\t中文 字 e.g. <|endoftext|> İstanbul".split(" ")


@pytest.fixture(scope="module")
def docs(spark):
    """Texts of many lengths, with nulls, empty, repeated and very long ones, and columns whose names clash with results."""
    draw = np.random.default_rng(5)
    texts = [None, "", " ", "...", *(" ".join(draw.choice(WORDS, n)) for n in draw.integers(1, 900, 150)), " ".join(draw.choice(WORDS, 30_000))]
    rows = [(i, t, "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "fox fox", "x", 7)], "doc_id long, text string, rank string, sequence_id int")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cut_texts_have_the_ids_of_the_plain_encoder(name):
    draw = np.random.default_rng(3)
    texts = ["".join(draw.choice(list(" \t\n\r\xa0　\x1c aAb1.,'sé́ΣßĲİ😀<|endoftext|>"), n)) for n in draw.integers(0, 40, 3000)]
    encoder = Encoder(tokenizer_file(name))
    plain = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in encoder.encode(texts)] == [x.ids for x in plain]


def _ids(docs, name: str, end: int) -> tuple[pd.DataFrame, list[list[int]]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    rows = docs.select("doc_id", "text").toPandas()
    return rows, [x.ids + [end] for x in tokenizer.encode_batch([t or "" for t in rows["text"]], add_special_tokens=False)]


def _crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_documents_are_packed_whole_without_loss(docs):
    rows, ids = _ids(docs, "byte_bpe_50k.json", 2)
    pieces = packed_whole(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2).toPandas()
    expected = Counter()
    for doc_id, own in zip(rows["doc_id"], ids):
        first = (len(own) - 1) % 1024 + 1
        starts = [0, *range(first, len(own), 1024)]
        expected.update((-1 if pd.isna(doc_id) else doc_id, i, s, _crc(own[s:e])) for i, (s, e) in enumerate(zip(starts, [*starts[1:], len(own)])))
    found = pieces.fillna({"doc_id": -1})[["doc_id", "piece", "start", "ids_crc32"]]
    assert Counter(map(tuple, found.astype(int).to_numpy().tolist())) == expected
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 1024
    assert pieces["sequence_id"].nunique() <= 1.03 * sum(map(len, ids)) / 1024 + 1
    assert packed_whole(docs.limit(0), tokenizer_file("byte_bpe_50k.json"), end_id=2).count() == 0


def test_best_fit_equals_placing_one_piece_after_the_other():
    lengths = np.random.default_rng(1).integers(1, 60, 3000)
    gaps: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else 64) - length)
    size, n = np.unique(lengths, return_counts=True)
    plan = best_fit(pd.DataFrame({"first": np.cumsum(n) - n, "length": size, "n": n}), 64)
    plan = plan.sort_values("first")
    ends = np.append(plan["first"].to_numpy()[1:], len(lengths))
    sequences = {r.sequence + i // r.each for r, end in zip(plan.itertuples(), ends) for i in range(end - r.first)}
    assert len(sequences) == len(gaps)


def test_cut_documents_and_token_files_hold_every_id(docs):
    rows, ids = _ids(docs, "word_bpe_49k.json", 1)
    pieces = packed_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1).toPandas()
    assert pieces["length"].sum() == sum(map(len, ids))
    by_id = {d: own for d, own in zip(rows["doc_id"], ids) if not pd.isna(d)}
    assert all(_crc(by_id[p.doc_id][p.start : p.start + p.length]) == p.ids_crc32 for p in pieces.dropna().itertuples())
    rows, ids = _ids(docs.where("doc_id is not null"), "byte_bpe_50k.json", 0)
    found = read_documents(write_token_table(docs.where("doc_id is not null"), tokenizer_file("byte_bpe_50k.json"), end_id=0, segment_tokens=5000)).toPandas().sort_values("start")
    order = np.argsort(rows["doc_id"], kind="stable")
    sizes = np.array([len(ids[i]) for i in order])
    assert found["doc_id"].tolist() == rows["doc_id"][order].tolist() and found["start"].tolist() == (np.cumsum(sizes) - sizes).tolist()
    assert found["ids_crc32"].tolist() == [_crc(ids[i]) for i in order]


def test_remembered_cells_give_the_nearest_entry():
    draw = np.random.default_rng(2)
    parts, entries = draw.integers(-3000, 3000, (4000, 3)), draw.integers(-3000, 3000, (16, 3))
    entries[7] = entries[3]  # a tie goes to the lower index
    parts[0] = 1 << 26  # far outside the grid
    nearest = NearestEntries(entries)
    distance = ((parts[:, None] - entries) ** 2).sum(2)
    for _ in range(2):
        best, error = nearest(parts)
        assert (best == distance.argmin(1)).all() and (error == distance.min(1)).all()


def test_vector_codes_equal_plain_quantisation(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(0, 0.2, (300, 16))
    rows = [(i, v.tolist(), int(i) % 3 if i % 7 else None, "x") for i, v in enumerate(vectors)]
    odd = [(400, None, 1, "x"), (401, [math.nan] * 16, 1, "x"), (402, [None] * 16, 1, "x"), (403, [], 1, "x"), (404, [math.inf] * 16, 1, "x"), (405, [1.0], 1, "x")]
    table = spark.createDataFrame([*rows, *odd, rows[0]], "vec_id long, embedding array<double>, label int, code string").repartition(5)
    found = compressed_vectors(table, rounds=3).toPandas().sort_values("vec_id")
    scaled = np.floor(np.concatenate([vectors[:1], vectors]) * 4096).astype(int).reshape(301, 8, 2)
    books = scaled[1:17].swapaxes(0, 1).copy()
    for turn in range(4):
        distance = ((scaled[:, :, None] - books) ** 2).sum(3)
        if turn < 3:
            for p, e in np.argwhere(np.ones((8, 16))):
                own = scaled[distance[:, p].argmin(1) == e, p]
                books[p, e] = own.sum(0) // len(own) if len(own) else books[p, e]
    error = distance.min(2).sum(1)
    labels = np.array(["None" if i % 7 == 0 else str(i % 3) for i in [0, *range(300)]])
    assert found["vec_id"].tolist() == [0, *range(300)] and found["error"].tolist() == error.tolist()
    assert found["code"].tolist() == ["".join(f"{b:02x}" for b in row) for row in distance.argmin(2)]
    assert found["label_error"].tolist() == [error[labels == x].sum() for x in labels]
    assert set(found["codebooks_sha256"]) == {hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()}
    assert compressed_vectors(table.limit(0)).count() == 0


def test_search_equals_scoring_every_document(spark, docs):
    queries = spark.createDataFrame([(1, "fox FOX Über über"), (2, "the lazy 中文"), (3, "nowhere"), (4, None), (5, "...")], "item_id long, text string")
    terms = lambda text: Counter(t.translate({c: c + 32 for c in range(65, 91)}) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
    rows = [(math.inf if pd.isna(d) else d, terms(t)) for d, t in docs.select("doc_id", "text").toPandas().itertuples(index=False)]
    n_docs, n_terms = sum(bool(t) for _, t in rows), sum(t.total() for _, t in rows)
    expected = []
    for item, text in queries.toPandas().itertuples(index=False):
        scores = []
        for doc_id, own in rows:
            norm = 75 + 25 * own.total() * n_docs // n_terms
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in o for _, o in rows) + 1))) for t in terms(text) if t in own}
            scores.append((-sum(terms(text)[t] * w * (10**9 * own[t] // (1000 * own[t] + 12 * norm)) for t, w in weight.items()), doc_id))
        expected += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(s for s in scores if s[0] < 0)[:20], 1)]
    found = search_documents(docs.repartition(3), queries).toPandas().fillna({"doc_id": math.inf}).sort_values(["item_id", "rank"])
    assert [tuple(r) for r in found.to_numpy().tolist()] == expected
    assert search_documents(docs.limit(0), queries).count() == 0 and search_documents(docs, queries.limit(0)).count() == 0


def test_whole_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"n": [len(batch)]})

    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    got = [r["n"] for r in stored_by_few(spark.range(0, 2500, 1, 1).mapInPandas(sizes, "n long"), "sizes").collect()]
    assert sum(got) == 2500 and max(got) == 1000 and spark.conf.get(key) == before


def test_a_worker_keeps_its_encoder_from_task_to_task(spark):
    def used_before(batches):
        own = encoder(tokenizer_file("byte_bpe_50k.json"))
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"worker": [os.getpid()], "again": [hasattr(own, "met")]})
            own.met = True

    tasks = spark.range(0, 40, 1, 40).mapInArrow(used_before, "worker long, again boolean").collect()
    assert len(tasks) == 40 and sum(not t.again for t in tasks) == len({t.worker for t in tasks}) < 40
