"""Audits of saved runs: result coverage and validity, and the written findings and suggestions.

Every check is a grouped aggregation or a keyed join over the artifact tables of
all runs at once; thresholds and word lists are parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkstats.operators.findings import distinct_results

# Causal wording, in priority order.
CAUSAL_TERMS = ("导致", "造成", "使得", "影响", "决定", "引起", "促成", "因为", "所以", "因此", "故而", "由此可见", "综上所述")
# Vague wording, in priority order.
VAGUE_TERMS = ("可能", "大概", "也许", "或许", "差不多", "基本上", "感觉", "认为", "觉得", "应该", "想必", "看样子")
# Generic verbs that make a short suggestion unspecific.
GENERIC_VERBS = ("加强", "改进", "提高", "优化", "完善")
# Phrases that count as a limitations caveat.
CAVEAT_PHRASES = ("局限性", "相关性不等于因果")
CAUSATION_CAVEAT = "相关性不等于因果"

REQUIRED_SECTIONS = ("point_estimation", "interval_estimation", "hypothesis_test")

# Citations in written evidence: a test statistic, and a p-value.
STATISTIC_CITATION = r"(?:χ²|χ2|[tFrUWz])\s*=\s*[+-]?(?:\d+(?:\.\d+)?|\.\d+)"
P_CITATION = r"p\s*([=<≤])\s*(\d+(?:\.\d+)?|\.\d+)"


def coverage_audit(
    analysis_runs: DataFrame,
    test_results: DataFrame,
    min_point: int = 5,
    min_interval: int = 5,
    min_hypothesis: int = 5,
    min_anova: int = 2,
    min_chi_square: int = 2,
) -> DataFrame:
    """Per run: distinct estimated columns and tests by kind, against the minimum quantities."""
    r = distinct_results(test_results)
    fam = F.col("family")
    first_var = F.element_at("variables", 1)
    per = r.groupBy("run_id").agg(
        F.count_distinct(F.when(fam == "point_estimation", first_var)).alias("point_columns"),
        F.count_distinct(F.when(fam == "interval_estimation", first_var)).alias("interval_columns"),
        F.count_distinct(F.when(fam == "hypothesis_test", F.struct("test", "variables", "term"))).alias("hypothesis_entries"),
        F.count_distinct(F.when(fam == "hypothesis_test", F.col("test"))).alias("hypothesis_types"),
        F.count_distinct(F.when(fam == "anova", F.struct("test", "variables"))).alias("anova_entries"),
        F.count_distinct(F.when(fam.isin("chi_square", "goodness_of_fit"), F.struct("test", "variables"))).alias("chi_square_entries"),
    )
    counts = ["point_columns", "interval_columns", "hypothesis_entries", "hypothesis_types", "anova_entries", "chi_square_entries"]
    out = analysis_runs.select("run_id").join(per, "run_id", "left").fillna(0, subset=counts)
    return out.select(
        "run_id",
        *counts,
        (F.col("point_columns") >= min_point).alias("point_ok"),
        (F.col("interval_columns") >= min_interval).alias("interval_ok"),
        (F.col("hypothesis_entries") >= min_hypothesis).alias("hypothesis_ok"),
        (F.col("anova_entries") >= min_anova).alias("anova_ok"),
        (F.col("chi_square_entries") >= min_chi_square).alias("chi_square_ok"),
        (
            (F.col("interval_columns") >= 1)
            & (F.col("hypothesis_types") >= 5)
            & (F.col("anova_entries") >= min_anova)
            & (F.col("chi_square_entries") >= min_chi_square)
        ).alias("self_check_ok"),
    )


def validity_audit(analysis_runs: DataFrame, test_results: DataFrame, min_n: int = 3) -> DataFrame:
    """Per run: impossible p-values, empty required sections and too-small samples."""
    r = distinct_results(test_results)
    p = F.col("p_value")
    per = r.groupBy("run_id").agg(
        F.count_if(p.isNotNull() & (F.isnan(p) | (p < 0) | (p > 1))).alias("bad_p"),
        F.count_if(F.col("error").isNull() & (F.col("n") < min_n)).alias("small_n"),
        *[F.bool_or(F.col("family") == s).alias(f"_has_{s}") for s in REQUIRED_SECTIONS],
    )
    out = analysis_runs.select("run_id").join(per, "run_id", "left").fillna(0, subset=["bad_p", "small_n"])
    missing = F.array_compact(F.array(*[F.when(~F.coalesce(F.col(f"_has_{s}"), F.lit(False)), F.lit(s)) for s in REQUIRED_SECTIONS]))
    out = out.select("run_id", "bad_p", missing.alias("missing_sections"), "small_n")
    return out.withColumn("valid", (F.col("bad_p") == 0) & (F.size("missing_sections") == 0) & (F.col("small_n") == 0))


def evidence_audit(findings: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Per finding: a statistic then a p-value cited, and the first cited p significant."""
    ev = F.col("evidence")
    has_evidence = F.coalesce(ev.rlike(f"{STATISTIC_CITATION}[\\s\\S]*?p\\s*[=<≤]\\s*(?:\\d+(?:\\.\\d+)?|\\.\\d+)"), F.lit(False))
    has_p = F.coalesce(ev.rlike(P_CITATION), F.lit(False))
    sign = F.when(has_p, F.regexp_extract(ev, P_CITATION, 1))
    value = F.when(has_p, F.regexp_extract(ev, P_CITATION, 2).cast("double"))
    ok = F.when(~has_p, F.lit(True)).when(sign.isin("<", "≤"), value <= threshold).otherwise(value < threshold)
    rows = findings.select("run_id", "finding_no", has_evidence.alias("has_evidence"), value.alias("p_cited"), sign.alias("p_comparator"), ok.alias("significant_ok"))
    return rows.dropDuplicates(["run_id", "finding_no"])


def _rounds_to(saved: Column, cited: Column) -> Column:
    """Whether ``saved``, rounded to the decimals of the number written in ``cited``, is that number; an exact half rounds either way."""
    decimals = F.length(F.regexp_extract(cited, r"\.(\d+)", 1))
    half = F.concat(F.lit("0."), F.repeat(F.lit("0"), decimals), F.lit("5"))
    exact = lambda x: x.try_cast("decimal(37,18)")
    return F.coalesce(F.abs(exact(saved) - exact(cited)) <= exact(half), F.lit(False))


def citation_check(findings: DataFrame, test_results: DataFrame) -> DataFrame:
    """Per finding: whether the first statistic and the first p-value it cites occur in its run's saved results.

    status is 'uncited' if either is missing, 'supported' if one result has
    both, 'mixed' if they come from different results, 'wrong statistic' or
    'wrong p' if only the other occurs, else 'invented'. tests names the tests
    whose results have both.
    """
    ev = F.col("evidence")
    statistic = F.regexp_extract(F.regexp_extract(ev, STATISTIC_CITATION, 0), r"([+-]?(?:\d+(?:\.\d+)?|\.\d+))$", 1)
    cited = findings.dropDuplicates(["run_id", "finding_no"]).select(
        "run_id", "finding_no", F.coalesce(statistic, F.lit("")).alias("_statistic"),
        F.coalesce(F.regexp_extract(ev, P_CITATION, 1), F.lit("")).alias("_sign"), F.regexp_extract(ev, P_CITATION, 2).alias("_p"),
    )
    saved = test_results.where("error is null").select("run_id", "test", "statistic", F.when(F.col("p_value").between(0, 1), F.col("p_value")).alias("p_value")).distinct()
    p, bound = F.col("p_value"), F.col("_p").try_cast("double")
    has_p = F.when(F.col("_sign") == "<", p < bound).when(F.col("_sign") == "≤", p <= bound).otherwise(_rounds_to(p, F.col("_p")))
    matched = cited.join(saved, "run_id", "left").withColumns({"_s": _rounds_to(F.col("statistic"), F.col("_statistic")), "_q": F.coalesce(has_p, F.lit(False))})
    both = F.col("_s") & F.col("_q")
    found = matched.groupBy("run_id", "finding_no").agg(
        F.bool_or((F.col("_statistic") == "") | (F.col("_sign") == "")).alias("uncited"), F.bool_or(both).alias("both"), F.bool_or("_s").alias("s"), F.bool_or("_q").alias("q"),
        F.array_sort(F.collect_set(F.when(both, F.col("test")))).alias("tests"),
    )
    status = F.when(F.col("uncited"), "uncited").when(F.col("both"), "supported").when(F.col("s") & F.col("q"), "mixed")
    status = status.when(F.col("q"), "wrong statistic").when(F.col("s"), "wrong p").otherwise("invented")
    return found.select("run_id", "finding_no", status.alias("status"), F.when(F.col("uncited"), F.array().cast("array<string>")).otherwise(F.col("tests")).alias("tests"))


def first_term(text: Column, terms: Sequence[str]) -> Column:
    """The first term, in list order, that occurs in the text as a substring."""
    return F.get(F.filter(F.array(*[F.lit(t) for t in terms]), lambda t: F.contains(text, t)), 0)


def wording_audit(findings: DataFrame, causal_terms: Sequence[str] = CAUSAL_TERMS, vague_terms: Sequence[str] = VAGUE_TERMS) -> DataFrame:
    c = F.col("conclusion")
    rows = findings.select("run_id", "finding_no", first_term(c, causal_terms).alias("causal_term"), first_term(c, vague_terms).alias("vague_term"))
    return rows.dropDuplicates(["run_id", "finding_no"]).withColumn("clean", F.col("causal_term").isNull() & F.col("vague_term").isNull())


def suggestion_grounding(suggestions: DataFrame, findings: DataFrame) -> DataFrame:
    """A suggestion is grounded when its evidence equals, exactly, a conclusion of the same run."""
    conclusions = findings.select("run_id", F.col("conclusion").alias("evidence")).distinct().withColumn("_match", F.lit(True))
    s = suggestions.select("run_id", "suggestion_no", "evidence").dropDuplicates(["run_id", "suggestion_no"])
    joined = s.join(conclusions, ["run_id", "evidence"], "left")
    return joined.select("run_id", "suggestion_no", ((F.col("evidence") != "") & F.coalesce("_match", F.lit(False))).alias("grounded"))


def suggestion_specificity(suggestions: DataFrame, min_chars: int = 10, min_tokens: int = 5, verbs: Sequence[str] = GENERIC_VERBS) -> DataFrame:
    s = F.col("suggestion")
    n_chars = F.length(s)
    n_tokens = F.regexp_count(s, F.lit(r"(?U)\S+"))
    verb = first_term(s, verbs)
    rows = suggestions.select(
        "run_id", "suggestion_no", n_chars.cast("int").alias("n_chars"), n_tokens.cast("int").alias("n_tokens"), verb.alias("generic_verb")
    ).dropDuplicates(["run_id", "suggestion_no"])
    return rows.withColumn("vague", (F.col("n_chars") < min_chars) | (F.col("generic_verb").isNotNull() & (F.col("n_tokens") < min_tokens)))


def completeness_audit(
    analysis_runs: DataFrame, findings: DataFrame, suggestions: DataFrame, min_findings: int = 5, min_suggestions: int = 3, min_charts: int = 3
) -> DataFrame:
    f = findings.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_findings"), F.bool_or(F.contains(F.col("conclusion"), F.lit(CAUSATION_CAVEAT))).alias("_f_caveat")
    )
    s = suggestions.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_suggestions"),
        F.bool_or(F.exists(F.array(*[F.lit(p) for p in CAVEAT_PHRASES]), lambda t: F.contains(F.col("direction"), t))).alias("_s_caveat"),
    )
    out = analysis_runs.select("run_id", "charts", "total_missing_pct").join(f, "run_id", "left").join(s, "run_id", "left")
    out = out.fillna(0, subset=["n_findings", "n_suggestions"])
    out = out.select(
        "run_id",
        "n_findings",
        "n_suggestions",
        F.size(F.array_distinct("charts")).cast("long").alias("n_charts"),
        F.col("total_missing_pct").isNotNull().alias("has_missing_rate"),
        (F.coalesce("_f_caveat", F.lit(False)) | F.coalesce("_s_caveat", F.lit(False))).alias("has_caveat"),
    )
    out = out.withColumn("findings_ok", F.col("n_findings") >= min_findings).withColumn("suggestions_ok", F.col("n_suggestions") >= min_suggestions).withColumn(
        "charts_ok", F.col("n_charts") >= min_charts
    )
    return out.withColumn("complete", F.col("findings_ok") & F.col("suggestions_ok") & F.col("charts_ok") & F.col("has_missing_rate") & F.col("has_caveat"))


# Section maxima and penalties of the 100-point scorecard.
SCORE_WEIGHTS = {
    "quantity": (40, {"point": 8, "interval": 8, "hypothesis": 8, "anova": 8, "chi_square": 8, "self_check": 4}),
    "validity": (20, {"p_range": 6, "non_significant_claim": 6, "empty_section": 4, "small_n": 4}),
    "findings": (20, {"count": 5, "evidence": 5, "causal": 5, "vague": 5}),
    "suggestions": (10, {"count": 3, "grounding": 4, "vague": 3}),
    "completeness": (10, {"profile": 3, "caveat": 4, "charts": 3}),
}
SECTION_HINTS = {
    "quantity": "Run more estimates and tests: five columns each for point and interval estimates, five hypothesis tests, two ANOVA and two chi-square tests.",
    "validity": "Fix impossible p-values, fill the required result sections, use samples of at least three, and claim only significant results.",
    "findings": "Write at least five findings, each citing a statistic and a p-value, without causal or vague wording.",
    "suggestions": "Give at least three specific suggestions, each grounded in a finding's conclusion.",
    "completeness": "Report the missing-data rate, a limitations caveat and at least three charts.",
}
PASS_SCORE = 60


def audit_scorecard(analysis_runs: DataFrame, test_results: DataFrame, findings: DataFrame, suggestions: DataFrame, pass_score: int = PASS_SCORE) -> DataFrame:
    """The 100-point score per run: section maxima minus penalties, floored at 0, plus hints."""
    cov = coverage_audit(analysis_runs, test_results)
    val = validity_audit(analysis_runs, test_results)
    ev = evidence_audit(findings).groupBy("run_id").agg(
        F.bool_and("has_evidence").alias("_all_evidence"), F.bool_and("significant_ok").alias("_all_sig")
    )
    wd = wording_audit(findings).groupBy("run_id").agg(
        F.bool_or(F.col("causal_term").isNotNull()).alias("_any_causal"), F.bool_or(F.col("vague_term").isNotNull()).alias("_any_vague")
    )
    gr = suggestion_grounding(suggestions, findings).groupBy("run_id").agg(F.bool_and("grounded").alias("_all_grounded"))
    sp = suggestion_specificity(suggestions).groupBy("run_id").agg(F.bool_or("vague").alias("_any_vague_s"))
    comp = completeness_audit(analysis_runs, findings, suggestions)
    j = cov.join(val, "run_id").join(comp, "run_id").join(ev, "run_id", "left").join(wd, "run_id", "left").join(gr, "run_id", "left").join(sp, "run_id", "left")

    def pen(flag: Column, points: int) -> Column:
        return F.when(flag, F.lit(points)).otherwise(F.lit(0))

    def section(name: str, penalties: list[tuple[str, Column]], empty: Column | None = None) -> tuple[Column, Column]:
        maximum, weights = SCORE_WEIGHTS[name]
        lost = sum((pen(flag, weights[key]) for key, flag in penalties), F.lit(0))
        score = F.greatest(F.lit(0), F.lit(maximum) - lost)
        if empty is not None:
            score = F.when(empty, F.lit(0)).otherwise(score)
        return score.alias(f"{name}_score"), (score < maximum)

    def yes(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(False))

    def no(c: str) -> Column:
        return ~F.coalesce(F.col(c), F.lit(True))

    sections = {
        "quantity": section(
            "quantity",
            [("point", ~F.col("point_ok")), ("interval", ~F.col("interval_ok")), ("hypothesis", ~F.col("hypothesis_ok")), ("anova", ~F.col("anova_ok")), ("chi_square", ~F.col("chi_square_ok")), ("self_check", ~F.col("self_check_ok"))],
        ),
        "validity": section(
            "validity",
            [("p_range", F.col("bad_p") > 0), ("non_significant_claim", no("_all_sig")), ("empty_section", F.size("missing_sections") > 0), ("small_n", F.col("small_n") > 0)],
        ),
        "findings": section(
            "findings",
            [("count", ~F.col("findings_ok")), ("evidence", no("_all_evidence")), ("causal", yes("_any_causal")), ("vague", yes("_any_vague"))],
            empty=F.col("n_findings") == 0,
        ),
        "suggestions": section(
            "suggestions",
            [("count", ~F.col("suggestions_ok")), ("grounding", no("_all_grounded")), ("vague", yes("_any_vague_s"))],
            empty=F.col("n_suggestions") == 0,
        ),
        "completeness": section(
            "completeness", [("profile", ~F.col("has_missing_rate")), ("caveat", ~F.col("has_caveat")), ("charts", ~F.col("charts_ok"))]
        ),
    }
    scores = [s for s, _ in sections.values()]
    total = sum((s for s in scores), F.lit(0))
    hints = F.array_compact(F.array(*[F.when(failed, F.lit(SECTION_HINTS[name])) for name, (_, failed) in sections.items()]))
    out = j.select("run_id", *scores, total.alias("total"), hints.alias("hints"))
    return out.withColumn("passed", F.col("total") >= pass_score).select(
        "run_id", *[f"{n}_score" for n in SCORE_WEIGHTS], "total", "passed", "hints"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

COVERAGE_AUDIT_SQL = """
WITH t AS (SELECT DISTINCT * FROM test_results),
c AS (SELECT run_id,
        count(DISTINCT variables[1]) FILTER (WHERE family = 'point_estimation') AS point_columns,
        count(DISTINCT variables[1]) FILTER (WHERE family = 'interval_estimation') AS interval_columns,
        count(DISTINCT (test, variables, term)) FILTER (WHERE family = 'hypothesis_test') AS hypothesis_entries,
        count(DISTINCT test) FILTER (WHERE family = 'hypothesis_test') AS hypothesis_types,
        count(DISTINCT (test, variables)) FILTER (WHERE family = 'anova') AS anova_entries,
        count(DISTINCT (test, variables)) FILTER (WHERE family IN ('chi_square', 'goodness_of_fit')) AS chi_square_entries
      FROM t GROUP BY run_id),
z AS (SELECT a.run_id, coalesce(point_columns, 0) AS point_columns, coalesce(interval_columns, 0) AS interval_columns,
        coalesce(hypothesis_entries, 0) AS hypothesis_entries, coalesce(hypothesis_types, 0) AS hypothesis_types,
        coalesce(anova_entries, 0) AS anova_entries, coalesce(chi_square_entries, 0) AS chi_square_entries
      FROM analysis_runs a LEFT JOIN c USING (run_id))
SELECT *, point_columns >= 5 AS point_ok, interval_columns >= 5 AS interval_ok, hypothesis_entries >= 5 AS hypothesis_ok,
       anova_entries >= 2 AS anova_ok, chi_square_entries >= 2 AS chi_square_ok,
       interval_columns >= 1 AND hypothesis_types >= 5 AND anova_entries >= 2 AND chi_square_entries >= 2 AS self_check_ok
FROM z
"""

VALIDITY_AUDIT_SQL = """
WITH t AS (SELECT DISTINCT * FROM test_results),
c AS (SELECT run_id,
        count(*) FILTER (WHERE p_value IS NOT NULL AND (isnan(p_value) OR p_value < 0 OR p_value > 1)) AS bad_p,
        count(*) FILTER (WHERE error IS NULL AND n < 3) AS small_n,
        bool_or(family = 'point_estimation') AS has_p, bool_or(family = 'interval_estimation') AS has_i, bool_or(family = 'hypothesis_test') AS has_h
      FROM t GROUP BY run_id)
SELECT a.run_id, coalesce(bad_p, 0) AS bad_p,
       list_filter(['point_estimation', 'interval_estimation', 'hypothesis_test'],
                   lambda s, i: NOT coalesce([has_p, has_i, has_h][i], false)) AS missing_sections,
       coalesce(small_n, 0) AS small_n,
       coalesce(bad_p, 0) = 0 AND coalesce(has_p AND has_i AND has_h, false) AND coalesce(small_n, 0) = 0 AS valid
FROM analysis_runs a LEFT JOIN c USING (run_id)
"""

SUGGESTION_GROUNDING_SQL = """
SELECT s.run_id, s.suggestion_no,
       s.evidence <> '' AND EXISTS (SELECT 1 FROM findings f WHERE f.run_id = s.run_id AND f.conclusion = s.evidence) AS grounded
FROM (SELECT DISTINCT ON (run_id, suggestion_no) * FROM suggestions) s
"""

COMPLETENESS_AUDIT_SQL = """
WITH f AS (SELECT run_id, count(*) AS n_findings, bool_or(contains(conclusion, '相关性不等于因果')) AS fc FROM findings GROUP BY run_id),
s AS (SELECT run_id, count(*) AS n_suggestions, bool_or(contains(direction, '局限性') OR contains(direction, '相关性不等于因果')) AS sc
      FROM suggestions GROUP BY run_id),
j AS (SELECT a.run_id, coalesce(n_findings, 0) AS n_findings, coalesce(n_suggestions, 0) AS n_suggestions,
             CAST(len(list_distinct(charts)) AS BIGINT) AS n_charts, total_missing_pct IS NOT NULL AS has_missing_rate,
             coalesce(fc, false) OR coalesce(sc, false) AS has_caveat
      FROM analysis_runs a LEFT JOIN f USING (run_id) LEFT JOIN s USING (run_id))
SELECT *, n_findings >= 5 AS findings_ok, n_suggestions >= 3 AS suggestions_ok, n_charts >= 3 AS charts_ok,
       n_findings >= 5 AND n_suggestions >= 3 AND n_charts >= 3 AND has_missing_rate AND has_caveat AS complete
FROM j
"""
