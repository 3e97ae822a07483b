"""Mixing a corpus to target domain weights with soft domain membership.

A classifier fitted on a labelled table gives every document a probability for
each domain. Each document then gets a rate, how often it should be read in one
pass over the mixture. Rates start at one and follow projected gradient steps of
a least-squares problem: the expected tokens of each domain, summed over all
documents, should equal the domain's share of the target. Only DataFrame
expressions are used; a gradient step needs one aggregation to one row.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkstats.llm.quality import words_of
from sparkstats.llm.tables import read_corpus, stored

#: The classifier is fitted on at most this many labelled documents, those with the smallest hashed ids.
MAX_TRAINING_DOCUMENTS = 10_000
#: The classifier knows this many telling words of each domain.
TERMS_PER_DOMAIN = 40
WORD_PARTS = 64
#: Steps of the least-squares fit. Targets that need more are missed by the ``target_gap`` of the result.
MAX_STEPS = 40
TOLERANCE = 1e-4

TARGETS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def _words(text: str = "text") -> Column:
    return words_of(F.lower(F.coalesce(F.col(text), F.lit(""))))


def domain_terms(docs: DataFrame, labelled: DataFrame, domains: list[str], terms: int = TERMS_PER_DOMAIN) -> tuple[list[float], dict[str, list[float]]]:
    """A naive Bayes model over telling words: log prior per domain, and per word the log-probability that a text of each domain has it.

    ``labelled`` holds doc_id and domain. The words are those whose share of
    documents differs most between a domain and the rest. Only words that a text
    has are evidence, so short texts are not judged by what they lack.
    """
    sample = labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull()).select("doc_id", "domain").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_DOCUMENTS)
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("domain", F.array_distinct(_words()).alias("words")), "labelled-words")
    sizes = {r["domain"]: r["n"] for r in texts.groupBy("domain").agg(F.count("*").alias("n")).collect()}  # one row per domain
    total = sum(sizes.values())
    share = {d: (F.col(f"`{d}`") + 0.5) / (sizes.get(d, 0) + 1.0) for d in domains}
    counts = texts.select("domain", F.explode("words").alias("word")).groupBy("word").agg(*(F.sum((F.col("domain") == d).cast("int")).alias(d) for d in domains), F.count("*").alias("_all"))
    lead = {d: F.abs(share[d] - (F.col("_all") - F.col(f"`{d}`") + 0.5) / (total - sizes.get(d, 0) + 1.0)) for d in domains}
    ranked = counts.select("word", F.array(*share.values()).alias("shares"), F.posexplode(F.array(*lead.values())).alias("d", "lead"))
    best = ranked.withColumn("part", F.pmod(F.xxhash64("word"), F.lit(WORD_PARTS)))
    for keys in (["d", "part"], ["d"]):  # the best of each part first, so that no task ranks all words
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("lead"), "word"))).where(F.col("rank") <= terms)
    rows = {r["word"]: r["shares"] for r in best.select("word", "shares").collect()}  # at most terms x domains rows
    prior = [math.log((sizes.get(d, 0) + 1) / (total + len(domains))) for d in domains]
    return prior, {w: list(map(math.log, s)) for w, s in rows.items()}


def domain_posteriors(docs: DataFrame, prior: list[float], terms: Mapping[str, list[float]]) -> DataFrame:
    """``docs`` with tokens (its words) and posterior (a probability per domain, to three decimals)."""
    names = sorted(terms)
    vocabulary = F.array(*map(F.lit, names)) if names else F.array().cast("array<string>")
    weights = F.array(*(F.array(*map(F.lit, terms[w])) for w in names)) if names else F.array().cast("array<array<double>>")
    words = docs.withColumn("_words", _words()).withColumn("tokens", F.size("_words").cast("long")).withColumn("_found", F.array_intersect("_words", vocabulary)).drop("_words")
    found = F.transform("_found", lambda w: F.get(weights, F.array_position(vocabulary, w).cast("int") - 1))
    odds = F.aggregate(found, F.array(*map(F.lit, prior)), lambda total, w: F.zip_with(total, w, lambda x, y: x + y))
    shifted = words.withColumn("_odds", odds).withColumn("_odds", F.transform("_odds", lambda x: F.exp(x - F.array_max("_odds"))))
    total = F.aggregate("_odds", F.lit(0.0), lambda a, x: a + x)
    return shifted.withColumn("posterior", F.transform("_odds", lambda x: F.round(x / total, 3))).drop("_odds", "_found")


def mixing_steps(posteriors: DataFrame, targets: list[float]) -> tuple[list[list[float]], float]:
    """The gradient steps, one number per domain each, that lead from rate 1 to the rates of the mixture, and the gap that remains.

    The gap is the largest difference between a domain's tokens and its target, as a share of all tokens.

    Documents with equal posteriors have equal rates, so the passes run over
    the distinct posteriors with their tokens. Residuals weigh 1 / the domain's
    tokens, which makes a step length of one safe.
    """
    n = len(targets)
    groups = stored(posteriors.groupBy("posterior").agg(F.sum("tokens").cast("double").alias("tokens")), "posteriors")
    sums = lambda rate: [F.sum(F.col("tokens") * F.col("posterior")[k] * rate).alias(f"d{k}") for k in range(n)]
    sizes = [x or 0.0 for x in groups.agg(*sums(F.lit(1.0))).first()]
    total, have, steps = sum(sizes), sizes, []
    wanted = [t * total / sum(targets) for t in targets]
    gap = lambda: max((abs(h - w) / total for h, w, s in zip(have, wanted, sizes) if s), default=0.0) if total else 0.0
    while len(steps) < MAX_STEPS and gap() > TOLERANCE:
        steps.append([(h - w) / s if s else 0.0 for h, w, s in zip(have, wanted, sizes)])
        have = groups.agg(*sums(rates(steps))).first()
    return steps, gap()


def rates(steps: list[list[float]]) -> Column:
    """The rate of a document with column ``posterior`` after projected gradient ``steps``."""
    down = lambda rate, step: F.greatest(F.lit(0.0), rate - reduce(lambda a, b: a + b, (F.col("posterior")[k] * s for k, s in enumerate(step))))
    return reduce(down, steps, F.lit(1.0))


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """``docs`` with tokens, posterior (in the order of ``targets``), rate and target_gap.

    target_gap is the same in all rows: by how much of all tokens the mixture
    misses the target of some domain, at most (TOLERANCE where the fit succeeded).

    ``docs`` needs doc_id and text; ``labelled`` needs doc_id and domain. A null
    or empty text has no tokens and gets its prior's rate; a domain without any
    tokens cannot be reached and is ignored; repeated rows count as often as
    they occur. Columns of ``docs`` with the names of results are replaced.
    """
    docs = docs.drop("tokens", "posterior", "rate", "target_gap")
    domains = list(targets)
    prior, terms = domain_terms(docs, labelled, domains)
    found = domain_posteriors(docs, prior, terms)
    small = stored(found.select("tokens", "posterior"), "document-posteriors")
    steps, gap = mixing_steps(small, [targets[d] for d in domains])
    return found.withColumn("rate", rates(steps)).withColumn("target_gap", F.lit(float(gap)))


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, domain): the language of the documents that ``labels`` lists."""
    return docs.select("doc_id", F.col("lang").alias("domain")).join(labels.select("doc_id").distinct(), "doc_id", "left_semi")


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Language posteriors and mixing rates of every document of the corpus."""
    docs, labels = (read_corpus(spark, folder, name) for name in ("documents", "labels"))
    return mixing_rates(docs.select("doc_id", "text"), labelled_languages(docs, labels), TARGETS).drop("text")
