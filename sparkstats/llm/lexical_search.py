"""Ranked search for words over all documents, with an index stratified by document length.

A document's length enters its scores only through a whole number, the
normaliser. Documents with equal normalisers form a stratum, and a term's
postings in a stratum are grouped by how often it occurs. Each such group has
one impact on the score, computed once. The greatest impacts bound what a
stratum can reach: strata are visited in the order of their bounds, until none
can still change a query's best documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkstats.llm.tables import collected, read_corpus, stored

BEST = 20
#: Words of the documents in one row of the index, about.
BLOCK_TERMS = 1 << 19
#: Characters of queries that are answered in one pass over the index, about.
QUERY_CHARS = 1 << 22

#: What stands for each byte of a text: separators become blanks, and only A-Z change their case.
_SPELLING = bytes(32 if b < 128 and not chr(b).isalnum() else b + 32 if 65 <= b <= 90 else b for b in range(256))

#: What a row of the index holds, each part packed into one binary column: the terms, and the documents with their postings.
TERMS = pa.schema([("terms", pa.list_(pa.binary())), ("df", pa.list_(pa.int32())), ("term_ends", pa.list_(pa.int32()))])
POSTINGS = pa.schema([("doc_ids", pa.list_(pa.int64())), *((c, pa.list_(pa.int32())) for c in ("norms", "norm_ends", "group_stratum", "group_tf", "group_ends", "postings"))])


def _pack(schema: pa.Schema, lists: dict) -> bytes:
    """Lists of a schema's columns as compressed Arrow data."""
    columns = [pa.ListArray.from_arrays([0, len(lists[f.name])], pa.array(lists[f.name]).cast(f.type.value_type)) for f in schema]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(pa.RecordBatch.from_arrays(columns, schema=schema))
    return sink.getvalue().to_pybytes()


def _unpack(data: pa.Scalar) -> dict[str, pa.Array]:
    batch = pa.ipc.open_stream(data.as_buffer()).read_next_batch()
    return {name: batch.column(name).flatten() for name in batch.schema.names}


def split_terms(texts: list[bytes | None]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct terms of ``texts`` (UTF-8), and for each occurrence of one its index among them and its text's place."""
    cut = pc.split_pattern(pa.array([(t or b"").translate(_SPELLING) for t in texts], pa.large_binary()), b" ")
    words = cut.flatten().dictionary_encode()
    term, text = words.indices.to_numpy().astype(np.int64), np.repeat(np.arange(len(texts)), np.diff(cut.offsets.to_numpy()))
    real = pc.not_equal(words.dictionary, pa.scalar(b"", pa.large_binary())).to_numpy(zero_copy_only=False)
    kept = real[term]
    return words.dictionary.filter(pa.array(real)), (np.cumsum(real) - 1)[term[kept]], text[kept]


def index_block(doc_ids: list[int | None], texts: list[bytes | None], n_docs: int, n_terms: int) -> dict[str, list]:
    """One row of the index: its documents by normaliser, and each term's postings by stratum and falling frequency."""
    terms, term, text = split_terms(texts)
    length = np.bincount(text, minlength=len(texts))
    norm = np.array([75 + 25 * n * n_docs // max(1, n_terms) for n in length.tolist()], np.int64)
    order = np.argsort(norm, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    norms, start = np.unique(norm[order], return_index=True)
    stratum = np.repeat(np.arange(len(norms)), np.diff([*start, len(order)]))
    pair, tf = np.unique(term * len(texts) + place[text], return_counts=True)
    term, doc = np.divmod(pair, max(1, len(texts)))
    by = np.lexsort((doc, -tf, stratum[doc], term))
    term, doc, tf = term[by], doc[by], tf[by]
    key = np.stack([term, stratum[doc], tf])
    first = np.flatnonzero(np.concatenate(([True], (key[:, 1:] != key[:, :-1]).any(0)))) if len(term) else np.array([], np.int64)
    return {
        "doc_ids": [doc_ids[i] for i in order],
        "norms": norms,
        "norm_ends": np.append(start[1:], len(order)),
        "terms": terms,
        "df": np.bincount(term, minlength=len(terms)),
        "term_ends": np.searchsorted(term[first], np.arange(len(terms)), side="right"),
        "group_stratum": stratum[doc[first]],
        "group_tf": tf[first],
        "group_ends": np.append(first[1:], len(term)) if len(first) else first,
        "postings": doc,
    }


def build_index(docs: DataFrame) -> tuple[DataFrame, int]:
    """Writes an index over all terms of ``docs`` (doc_id, text); returns it with the number of documents that hold a term.

    Each task indexes its own documents in blocks, so no text is shuffled. A null
    text holds no term. Repeated rows are documents of their own; other columns
    are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = [len((text.as_py() or b"").translate(_SPELLING).split()) for batch in batches for text in batch.column("text")]
        yield pa.RecordBatch.from_pydict({"docs": [sum(map(bool, n))], "terms": [sum(n)]})

    n_docs, n_terms = docs.select("text").mapInArrow(count, "docs long, terms long").agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("docs", "terms"))).first()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids: list[int | None] = []
        texts: list[bytes | None] = []
        size = 0

        def block() -> pa.RecordBatch:
            row = index_block(doc_ids, texts, n_docs, n_terms)
            return pa.RecordBatch.from_pydict({"terms": [_pack(TERMS, row)], "postings": [_pack(POSTINGS, row)]})

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                doc_ids.append(doc_id.as_py())
                texts.append(text.as_py())
                size += len(texts[-1] or b"")
                if size >= 6 * BLOCK_TERMS:
                    yield block()
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield block()

    return stored(docs.mapInArrow(blocks, "terms binary, postings binary"), "text-index"), n_docs


class Queries:
    """Queries as terms with weights, ready to search blocks of the index for their ``k`` best documents."""

    def __init__(self, texts: list[bytes | None], k: int):
        self.vocabulary, term, query = split_terms(texts)
        pair, times = np.unique(query * max(1, len(self.vocabulary)) + term, return_counts=True)
        query, self.term = np.divmod(pair, max(1, len(self.vocabulary)))
        self.times, self.ends, self.k = times, np.searchsorted(query, np.arange(len(texts) + 1)), k
        self.weight = np.zeros(len(self.vocabulary), np.int64)

    def frequencies(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per task, the documents that hold each term of the queries."""
        total = np.zeros(len(self.vocabulary), np.int64)
        for row in (_unpack(data) for batch in batches for data in batch.column("terms")):
            known = pc.index_in(row["terms"].cast(pa.large_binary()), value_set=self.vocabulary)
            found = known.is_valid().to_numpy(zero_copy_only=False)
            total[known.drop_null().to_numpy()] += row["df"].to_numpy()[found]
        yield pa.RecordBatch.from_pydict({"term": pa.array(np.flatnonzero(total), pa.int64()), "df": pa.array(total[total > 0], pa.int64())})

    def weigh(self, term: np.ndarray, df: np.ndarray, n_docs: int) -> None:
        """Sets the weights of terms from the number of documents that hold them."""
        self.weight[term] = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()]

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per task, each query's best documents: query, doc_id and score. Equal scores go by ascending doc_id."""
        n = len(self.ends) - 1
        best_score, best_doc = [np.zeros(0, np.int64)] * n, [np.zeros(0, np.int64)] * n
        for batch in batches:
            for terms, postings in zip(batch.column("terms"), batch.column("postings")):
                block = Block(_unpack(terms) | _unpack(postings), self)
                for q in range(n):
                    own = slice(self.ends[q], self.ends[q + 1])
                    best_score[q], best_doc[q] = block.best(self.term[own], self.times[own], best_score[q], best_doc[q], self.k)
        query = np.repeat(np.arange(n), [len(s) for s in best_score])
        doc = np.concatenate([*best_doc, np.zeros(0, np.int64)])
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(doc, mask=doc == _NO_ID), pa.array(np.concatenate([*best_score, np.zeros(0, np.int64)]))], ["query", "doc_id", "score"])


_NO_ID = np.iinfo(np.int64).max  # stands for a missing doc_id, which comes last among equal scores


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers of the ranges from ``start`` up to ``end``, one range after the other."""
    size = end - start
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


class Block:
    """One row of the index, with the impacts of the queries' terms on scores."""

    def __init__(self, row: dict[str, pa.Array], queries: Queries):
        number = {name: values.to_numpy(zero_copy_only=False) for name, values in row.items() if name not in ("terms", "doc_ids")}
        self.doc_ids = row["doc_ids"].fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        self.norm_start, self.norm_end = np.append(0, number["norm_ends"][:-1]), number["norm_ends"]
        self.stratum, self.postings = number["group_stratum"], number["postings"]
        self.group_end = number["group_ends"].astype(np.int64)
        self.group_start = np.append(0, self.group_end[:-1])
        here = pc.index_in(queries.vocabulary, value_set=row["terms"].cast(pa.large_binary())).fill_null(-1).to_numpy(zero_copy_only=False)
        ends = np.append(number["term_ends"].astype(np.int64), 0)  # a term that is not here has no groups
        self.end = ends[here]
        self.start = np.where(here > 0, ends[here - 1], 0)
        tf, norm = number["group_tf"].astype(np.int64), number["norms"].astype(np.int64)
        self.impact = np.zeros(len(tf), np.int64)
        own = _ranges(self.start, self.end)
        self.impact[own] = np.repeat(queries.weight, self.end - self.start) * (1_000_000_000 * tf[own] // (1000 * tf[own] + 12 * norm[self.stratum[own]]))

    def best(self, terms: np.ndarray, times: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of the documents found so far and those of this block, for a query with ``terms``, each counted ``times``."""
        start, end = self.start[terms], self.end[terms]
        groups = _ranges(start, end)
        impact, stratum = self.impact[groups] * np.repeat(times, end - start), self.stratum[groups]
        term = np.repeat(np.arange(len(terms)), end - start)
        # A term's groups run from frequent to rare within a stratum, so the first has the greatest impact.
        top = np.concatenate(([True], (stratum[1:] != stratum[:-1]) | (term[1:] != term[:-1])))[: len(groups)]
        bound = np.zeros(len(self.norm_end), np.int64)
        np.add.at(bound, stratum[top], impact[top])
        order = np.argsort(-bound, kind="stable")
        size = np.cumsum((self.norm_end - self.norm_start)[order])
        at = 0
        while at < len(order) and bound[order[at]] > 0 and (len(score) < k or bound[order[at]] >= score[-1]):
            # Visit the next strata together, as many as hold a few times k documents.
            until = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + 64 * k, side="right")))
            if len(score) == k:
                until = len(order)
            visited = np.zeros(len(bound), bool)
            visited[order[at:until]] = True
            if len(score) == k:
                visited &= bound >= score[-1]
            chosen = np.flatnonzero(visited[stratum])
            first, last = self.group_start[groups[chosen]], self.group_end[groups[chosen]]
            total = np.zeros(len(self.doc_ids), np.int64)
            np.add.at(total, self.postings[_ranges(first, last)], np.repeat(impact[chosen], last - first))
            found = np.flatnonzero(total > (0 if len(score) < k else score[-1] - 1))
            score, doc = np.concatenate([score, total[found]]), np.concatenate([doc, self.doc_ids[found]])
            rank = np.lexsort((doc, -score))[:k]
            score, doc, at = score[rank], doc[rank], until
        return score, doc


def search_documents(docs: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that best match each of ``queries`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; documents that score 0 are
    left out, equal scores go by ascending doc_id. Queries are answered in blocks
    of bounded size, each against the whole index. Of several texts with one
    item_id the smallest counts; a null text finds nothing.
    """
    spark = docs.sparkSession
    index, n_docs = build_index(docs)
    queries = queries.groupBy("item_id").agg(F.min("text").alias("text"))
    blocks = 1 + (queries.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS
    found = []
    for block in range(blocks):
        asked = collected(queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", F.col("text").cast("binary").alias("text")))
        own = Queries(asked["text"].tolist(), k)
        df = collected(index.select("terms").mapInArrow(own.frequencies, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")))
        own.weigh(df["term"].to_numpy(), df["df"].to_numpy(), n_docs)
        items = spark.createDataFrame(pd.DataFrame({"query": range(len(asked)), "item_id": asked["item_id"].astype("Int64")}), "query long, item_id long")
        found.append(index.mapInArrow(own.search, "query long, doc_id long, score long").join(F.broadcast(items), "query"))
    answers = found[0]
    for more in found[1:]:
        answers = answers.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents of the corpus that best match each benchmark item."""
    return search_documents(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
