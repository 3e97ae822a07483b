"""Corpus operators on small made-up tables with odd rows: nulls, empty texts, copies, clashing columns."""

import datetime as dt
import functools
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkstats.llm import fingerprints, language_model, mixing, near_duplicates, quality, revisits

WORDS = [a + b for a in "ka lo mi nu pe ra si to".split() for b in "bar den fin gol hus jem kit lum".split()]
SCHEMA = "doc_id long, text string, source string, kept string, score string"


def prose(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    copy = prose(1).split()
    copy[60] = "changed"
    texts = [prose(1), prose(1), " ".join(copy), prose(2), None, "", "two words", "Two  Words", " \n "]
    return spark.createDataFrame([(i, t, None if i % 2 else "s", "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_near_duplicate_classes(spark, docs):
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_components(docs).collect()}
    assert {k: v[1] for k, v in rows.items()} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8}
    assert [rows[i][0] for i in (0, 4, 5, 6)] == [116, 0, 0, 1]


def test_near_duplicate_stage_keeps_texts_with_missing_or_shared_ids(spark):
    rows = [(2, prose(1)), (1, prose(1)), (None, prose(1)), (2, prose(2)), (2, prose(2)), (2, prose(3)), (None, prose(4)), (None, prose(5)), (None, prose(5)), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    out = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, out)) == Counter([(1, prose(1)), (2, prose(2)), (2, prose(3)), (None, prose(4)), (None, prose(5)), (3, None)])


def test_boilerplate_lines_reject_depleted_documents(spark):
    banner = " ".join(["banner"] + WORDS[:55])
    rows = [(i, banner + "\n" + (prose(i, 5) if i < 15 else prose(i)), "s", "x", "y") for i in range(30)]
    rows += [(30, None, None, None, None), (31, "", "s", None, None)]
    out = {r["doc_id"]: r["kept"] for r in quality.quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {i: 15 <= i < 30 for i in range(32)}


def test_boilerplate_lines_are_removed_from_kept_documents(spark):
    """The banner is made up for the test."""
    texts = [f"{prose(i)}\n\n  Accept  OUR cookies \n{prose(i + 100)}\naccept our cookies" for i in range(12)] + [prose(50) + "\n\nOnly here\n"]
    rows = [(i, t, "s", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, source string, n_chars long")
    out = corpus_pipeline.drop_low_quality(spark, docs, "")
    whole = [f"{prose(i)}\n\n{prose(i + 100)}" for i in range(12)] + texts[12:]
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect())) == sorted((i, whole[i], "s", len(whole[i])) for i in [0, *range(13)])
    shares = {r["doc_id"]: r["boilerplate_share"] for r in quality.quality_verdicts(docs).collect()}
    assert shares == {i: 3 / 243 if i < 12 else 0.0 for i in range(13)}


def test_long_lines_are_boilerplate_in_hosts_of_any_size(spark):
    """Unrelated documents of the host change the verdict on short lines only."""
    passage = " ".join(WORDS[:60])
    rows = [(i, f"{passage}\nchapter two\n{prose(i, 5)}", "s") for i in range(12)]
    others = [(i, f"other {i}", "s") for i in range(100, 3100)]
    for more, text in (([], lambda i: prose(i, 5)), (others, lambda i: f"chapter two\n{prose(i, 5)}")):
        out = quality.quality_verdicts(spark.createDataFrame(rows + more, "doc_id long, text string, source string")).where("doc_id < 12").collect()
        assert {r["doc_id"]: (r["kept"], r["clean_text"]) for r in out} == {i: (False, text(i)) for i in range(12)}


def test_fingerprints_of_all_documents(docs):
    rows = {r["doc_id"]: r for r in fingerprints.edit_fingerprints(docs, ranges=3).collect()}
    assert len(rows) == 9 and rows[1]["near_next"] == 1.0 and rows[4]["n_chars"] == 0
    assert rows[0]["fingerprint"] == rows[1]["fingerprint"]


def katz(training: list[str], order: int):
    """P(w | context) of a backoff model worked out word by word; None stands for the end of a text and before its first word."""
    texts = [[*[None] * (order - 1), *t.split(), None] for t in training]
    grams = {k: Counter(tuple(t[i - k + 1 : i + 1]) for t in texts for i in range(order - 1, len(t))) for k in range(1, order + 1)}
    shares = {k: language_model.kept_shares(Counter(c.values())) for k, c in grams.items()}
    less = lambda c, k: c * shares[k][c] if c in shares[k] else c - 0.5
    single = {w: less(c, 1) / grams[1].total() for (w,), c in grams[1].items()}
    followers = defaultdict(Counter)
    for k in range(2, order + 1):
        for gram, c in grams[k].items():
            followers[gram[:-1]][gram[-1]] += c

    @functools.cache
    def weight(context):
        after = followers[context]
        return (1 - sum(probability(x, context) for x in after)) / (1 - sum(probability(x, context[1:]) for x in after)) if after else 1.0

    def probability(w, context):
        if not context:
            return single.get(w, 1 - sum(single.values()))
        after = followers[context]
        return less(after[w], len(context) + 1) / after.total() if w in after else weight(context) * probability(w, context[1:])

    return probability


@pytest.mark.parametrize("order, fan_bits", [(2, 8), (2, 1), (3, 2)])
def test_backoff_scores_equal_a_plain_model_that_sums_to_one(spark, monkeypatch, order, fan_bits):
    """After every context, known words, the end and the class of unknown words share all probability; chunks and merged messages change nothing."""
    monkeypatch.setattr(language_model, "PART_TOKENS", 32)
    monkeypatch.setattr(language_model, "CHUNK_TOKENS", 40)
    monkeypatch.setattr(language_model, "FAN_BITS", fan_bits)
    texts = ["a b a c", "a b b", "c a b d", "", prose(3), prose(4)]
    known = ["a", "b", "c", "d", *WORDS[:5]]
    probability = katz(texts, order)
    for context in itertools.product([*known, None, "new"], repeat=order - 1):
        if None not in context[1:] or not any(context):  # nothing follows the end of a text
            assert math.isclose(sum(probability(w, context) for w in [*{w for t in texts for w in t.split()}, None, "new"]), 1.0, rel_tol=1e-9)
    asked = [f"{v} {w}" for v in known for w in [*known, "new"]] + ["new new a", "A\tB", "a b a c", "c a b b"]
    rows = [(i, t, True) for i, t in enumerate(texts)] + [(100 + i, t, False) for i, t in enumerate(asked)] + [(None, None, None), (None, "a", False)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, training boolean").repartition(3)
    out = {r["doc_id"]: r for r in language_model.text_scores(frame, F.col("training"), order).collect()}
    assert len(out) == len(texts) + len(asked) + 1 and out[None]["n_tokens"] == 3
    for i, text in enumerate(asked):
        words = [*[None] * (order - 1), *text.lower().split(), None]
        plain = sum(math.log10(probability(words[j], tuple(words[j - order + 1 : j]))) for j in range(order - 1, len(words)))
        assert math.isclose(out[100 + i]["score"], plain, rel_tol=1e-9)


def test_language_model_without_texts(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.text_scores(frame, F.lit(True)).count() == 0
    (row,) = language_model.text_scores(spark.createDataFrame([(1, "a b")], frame.schema), F.lit(False)).collect()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["score"]) == (3, 0, 0, 0.0)


def test_rates_reach_the_targets(spark):
    rows = [(i, prose(i, 40) + (" der und" if i % 4 == 0 else " the and"), "de" if i % 4 == 0 else "en") for i in range(80)]
    frame = spark.createDataFrame([*rows, (99, None, None)], "doc_id long, text string, domain string")
    out = mixing.mixing_rates(frame, frame.select("doc_id", "domain"), {"en": 0.5, "de": 0.5}).collect()
    sums = [sum(r["posterior"][k] * r["tokens"] * r["rate"] for r in out) for k in (0, 1)]
    assert len(out) == 81 and abs(sums[0] - sums[1]) < 0.01 * sum(sums)
    assert {r["target_gap"] for r in out} == {out[0]["target_gap"]} and out[0]["target_gap"] <= mixing.TOLERANCE


def test_rates_tell_how_far_they_miss_the_targets(spark):
    """Where every text is as likely of either domain, no rates can move the shares."""
    found = spark.createDataFrame([([0.5, 0.5], 10)], "posterior array<double>, tokens long")
    _, gap = mixing.mixing_steps(found, [0.9, 0.1])
    assert math.isclose(gap, 0.4, abs_tol=1e-3)


def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    rows = [
        (1, "http://A.org/x/?utm_source=f", day(1), 200, {"ETag": '"1"', "Content-Type": "t"}, 11),
        (2, "https://a.org/x#top", day(2), 304, {"etag": 'W/"1"', "Date": "2", "Content-Type": "u"}, None),
        (3, "http://a.org/x", day(3), 200, {"ETag": '"2"'}, 12),
        (4, "http://a.org/x", day(4), 304, {"ETag": '"1"'}, None),
        (5, "http://b.org/", day(1), 304, None, None),
        (6, None, day(1), 304, {}, None),
    ]
    frame = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, digest long")
    out = {r["record_id"]: r for r in revisits.resolve_revisits(frame).collect()}
    assert {k: (r["source_id"], r["validator"], r["resolved"], r["digest"]) for k, r in out.items()} == {
        2: (1, "etag", True, 11), 4: (3, "changed", False, None), 5: (None, None, False, None), 6: (None, None, False, None)}
    assert out[2]["headers"] == {"etag": 'W/"1"', "date": "2", "content-type": "t"}
