"""Quality rules for documents: word statistics and line frequency across documents.

A line that many different documents of one host carry (menus, licence notes,
cookie banners) is boilerplate. Such lines are removed, and a document that has
little else is rejected. Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.functions import let
from sparkstats.llm.tables import WHITE_SPACE, read_corpus

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line is boilerplate from this many different documents of a host, however large the host is.
MIN_LINE_DOCUMENTS = 10
#: Lines of fewer characters, such as "Chapter 2", recur by chance; they must also be in this share of the host's documents.
LONG_LINE_CHARS = 25
LINE_DOCUMENT_SHARE = 0.005
#: A document is depleted when boilerplate lines hold more than this share of its words.
MAX_BOILERPLATE_SHARE = 0.7

SYMBOLS = "#*$%&|<>"


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but white space."""
    return F.array_remove(F.split(text, WHITE_SPACE + "+"), "")


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Each window becomes one long: its hash above, its position in the low bits.
    After sorting, equal windows are neighbours, so the cost is that of a sort.
    """

    def of_hashes(h: Column) -> Column:
        shift = F.ceil(F.log2(F.size(h) + F.lit(1.0))).cast("int")
        windows = F.transform(F.slice(h, 1, F.size(h) - 2), lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(let(shift, lambda k: of_windows(w, k))))

    def of_windows(w: Column, k: Column) -> Column:
        packed = F.sort_array(F.transform(w, lambda x, i: F.call_function("shiftleft", x, k).bitwiseOR(i.cast("long"))))
        high = lambda x: F.call_function("shiftright", x, k)
        equal = lambda x, y: F.coalesce(high(x) == high(y), F.lit(False))
        again = lambda s: F.filter(s, lambda x, i: equal(x, F.get(s, i + 1)) | equal(x, F.get(s, i - 1)))
        starts = let(packed, again)
        low = F.transform(starts, lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), k) - 1))
        return let(low, lambda p: F.size(F.array_distinct(F.concat(p, F.transform(p, lambda x: x + 1), F.transform(p, lambda x: x + 2)))))

    return F.when(F.size(words) < 4, 0).otherwise(let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes))


def word_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed (null text: no words)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measured = docs.select(
        "*",
        let(words_of(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words"))).alias("_w"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    failed = (F.col("_w.n_words") < MIN_WORDS) | (100 * F.col("_w.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("_w.n_words"))
    return measured.select("*", "_w.*", failed.alias("base_failed")).drop("_w")


def normal_lines(text: Column) -> Column:
    """The lines of a text in lower case, with single spaces and none at the ends."""
    return F.transform(F.split(F.lower(text), "\n"), lambda x: F.trim(F.regexp_replace(x, WHITE_SPACE + "+", " ")))


def document_lines(docs: DataFrame, host: str) -> DataFrame:
    """One row per document and distinct normalised line: host, line hash, the line's words, whether it is long, the words of all such lines, and a hash of the whole text."""
    of_line = lambda x: F.struct(F.xxhash64(x).alias("line"), (F.length(x) - F.length(F.translate(x, " ", "")) + 1).alias("words"), (F.length(x) >= LONG_LINE_CHARS).alias("long"))
    lines = F.transform(F.array_remove(F.array_distinct(normal_lines(F.col("text"))), ""), of_line)
    counted = let(lines, lambda x: F.struct(x.alias("lines"), F.aggregate(x, F.lit(0).cast("long"), lambda n, y: n + y["words"]).alias("all_words")))
    found = docs.select("doc_id", F.col(host).alias("host"), F.xxhash64("text").alias("text_hash"), counted.alias("_l"))
    return found.select("doc_id", "host", "text_hash", "_l.all_words", F.explode("_l.lines").alias("l")).select("doc_id", "host", "text_hash", "all_words", "l.*")


def boilerplate_lines(docs: DataFrame, host: str = "source", min_documents: int = MIN_LINE_DOCUMENTS, share: float = LINE_DOCUMENT_SHARE) -> DataFrame:
    """Per document (doc_id, text_hash) with lines that many documents of its host carry: the hashes of these lines and their share of its words.

    Exact copies of a text count as one document, so a copied article is not
    mistaken for boilerplate. Documents without a host form one host.
    """
    lines = document_lines(docs, host)
    counts = lines.select("host", "line", "long", "text_hash").distinct().groupBy("host", "line", "long").agg(F.count("*").alias("documents"))
    hosts = docs.select(F.col(host).alias("host"), F.xxhash64("text").alias("t")).distinct().groupBy("host").agg(F.count("*").alias("host_documents"))
    frequent = (
        counts.where(F.col("documents") >= min_documents).alias("c").join(hosts.alias("h"), F.col("c.host").eqNullSafe(F.col("h.host")))
        .where(F.col("c.long") | (F.col("c.documents") >= share * F.col("h.host_documents"))).select("c.host", "c.line")
    )
    marked = lines.alias("l").join(frequent.alias("f"), F.col("l.host").eqNullSafe(F.col("f.host")) & (F.col("l.line") == F.col("f.line")))
    found = marked.groupBy("l.doc_id", "l.text_hash").agg(F.collect_set(F.struct("l.line", "l.words")).alias("found"), F.max("l.all_words").alias("all_words"))
    lost = F.aggregate("found", F.lit(0).cast("long"), lambda n, x: n + x["words"])
    return found.select("doc_id", "text_hash", F.col("found.line").alias("lines"), (lost / F.col("all_words")).alias("boilerplate_share"))


def without_lines(text: Column, hashes: Column) -> Column:
    """``text`` without the lines that have one of ``hashes``; as it is where ``hashes`` is null."""
    kept = lambda own: F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(hashes, F.get(own, i)))
    return F.when(hashes.isNull(), text).otherwise(let(F.transform(normal_lines(text), lambda x: F.xxhash64(x)), lambda own: F.array_join(kept(own), "\n")))


def quality_verdicts(docs: DataFrame, host: str = "source", max_share: float = MAX_BOILERPLATE_SHARE) -> DataFrame:
    """``docs`` with its word statistics, boilerplate_share, ``kept`` and clean_text, the text without its boilerplate lines.

    ``docs`` needs doc_id, text and the host column; further columns pass
    through, unless they bear the name of a result, in which case the result
    replaces them. Statistics and verdict are those of the whole text. A null
    or empty text has no words and is not kept; repeated rows get equal
    verdicts; a row without doc_id is judged by its text.
    """
    results = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "boilerplate_share", "kept", "clean_text", "text_hash", "_w")
    docs = docs.drop(*results)
    found = boilerplate_lines(docs, host)
    measured = word_statistics(docs).withColumn("text_hash", F.xxhash64("text"))
    joined = measured.alias("m").join(found.alias("s"), F.col("m.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("m.text_hash") == F.col("s.text_hash")), "left")
    share = F.coalesce(F.col("s.boilerplate_share"), F.lit(0.0))
    kept = ~F.col("base_failed") & (share <= max_share)
    return joined.select("m.*", share.alias("boilerplate_share"), kept.alias("kept"), without_lines(F.col("m.text"), F.col("s.lines")).alias("clean_text")).drop("text_hash")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics, the verdict and the cleaned text of every document of the corpus."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", "source")
    return quality_verdicts(docs).drop("text", "source")
