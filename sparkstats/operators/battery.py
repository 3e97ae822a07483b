"""Batteries: the automatic analysis, and screening and running proposed hypotheses.

Which columns a test uses depends on each segment's column types, so the
segment's choices are computed first (one small row per segment) and then
applied to every response row as *role* columns (``x``, ``y``, ``g`` ...)
through a map lookup. Each test family then runs once over all segments,
instead of once per segment.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkstats.operators import estimate, inference
from sparkstats.operators.long_format import stack_measures
from sparkstats.operators.profile import BY, classify_columns, numeric_moments
from sparkstats.operators.ranks import cumulative_counts, quantiles_from_ranked
from sparkstats.sources.tables import ANSWER_COLUMNS, MEASURES

RESULT_COLUMNS = ("family", "test", "variables", "term", "n", "statistic", "df1", "df2", "p_value", "significant", "error")

# Method names accepted for proposed hypotheses, with their codes.
METHOD_CODES = {
    "t检验": "ttest",
    "配对t检验": "paired_ttest",
    "ANOVA": "anova",
    "卡方检验": "chi_square",
    "相关性分析": "correlation",
    "分布检验": "normality",
    "ttest": "ttest",
    "paired_ttest": "paired_ttest",
    "anova": "anova",
    "chi_square": "chi_square",
    "correlation": "correlation",
    "normality": "normality",
}


def _result(df: DataFrame, by: Sequence[str], family: str, test: str, variables: Column, term: Column | None = None, n: str | Column = "n",
            statistic: str | None = "statistic", df1: str | Column | None = None, df2: str | None = None, p: str | None = "p_value",
            significant: Column | None = None, error: str | None = "error") -> DataFrame:
    def col(x, t="double"):
        if x is None:
            return F.lit(None).cast(t)
        return (F.col(x) if isinstance(x, str) else x).cast(t)

    sig = significant if significant is not None else (F.col(p) < F.lit(estimate.ALPHA) if p else F.lit(None).cast("boolean"))
    return df.select(
        *by,
        F.lit(family).alias("family"),
        F.lit(test).alias("test"),
        variables.alias("variables"),
        (term if term is not None else F.lit(None).cast("string")).alias("term"),
        col(n, "long").alias("n"),
        col(statistic).alias("statistic"),
        col(df1).alias("df1"),
        col(df2).alias("df2"),
        col(p).alias("p_value"),
        sig.alias("significant"),
        col(error, "string").alias("error"),
    )


def _judged(alpha: Column) -> Column:
    """The significance flag of a result row under ``alpha``; rows that never had one keep null."""
    return F.when(F.col("significant").isNotNull(), F.col("p_value") < alpha)


def column_roles(df: DataFrame, by: Sequence[str] = BY, columns: Sequence[str] = ANSWER_COLUMNS) -> DataFrame:
    """Per segment: numeric columns, categoricals with 3+ levels, binary factors and all battery categoricals, in table order."""
    roles = classify_columns(df, by, columns)
    order = F.lit(None).cast("int")
    for i, c in enumerate(columns):
        order = F.when(F.col("column_name") == c, F.lit(i)).otherwise(order)
    roles = roles.withColumn("_pos", order)

    def ordered(cond: Column, name: str) -> Column:
        return F.transform(F.array_sort(F.collect_list(F.when(cond, F.struct("_pos", "column_name")))), lambda s: s["column_name"]).alias(name)

    return roles.groupBy(*by).agg(
        ordered(F.col("battery_numeric"), "numeric"),
        ordered(F.col("battery_categorical") & (F.col("distinct") >= 3), "multi"),
        ordered(F.col("battery_binary"), "binary"),
        ordered(F.col("battery_categorical"), "categorical"),
    )


def profile_moments(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Moments of every measure per segment (one row per segment and measure)."""
    return numeric_moments(stack_measures(df, by, MEASURES, drop_missing=False), [*by, "column_name"])


def _value_of(names: Sequence[str], key: Column, cast: str) -> Column:
    """The value of the column named by ``key`` in the current row."""
    m = F.create_map(*[x for c in names for x in (F.lit(c), F.col(c).cast(cast))])
    return F.element_at(m, key)


def _numeric_value(name_col: Column, columns: Sequence[str]) -> Column:
    v = _value_of(columns, name_col, "double")
    return F.when(~F.isnan(v), v)


def _two_group_welch(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Welch test of ``x`` between the two levels of ``g`` (ascending label order)."""
    return _welch_of_levels(inference.group_moments(df, by, "x", "g"), by)


def _welch_of_levels(g: DataFrame, by: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*by).orderBy("level")
    g = g.withColumn("_i", F.row_number().over(w))
    m = g.groupBy(*by).agg(*[F.max(F.when(F.col("_i") == i, F.col(c))).alias(f"{c}{i}") for i in (1, 2) for c in ("n", "mean", "var")])
    return inference._welch_from_moments(m.fillna(0, subset=["n1", "n2"]), by, estimate.ALPHA, "n < 3")


def answer_counts(df: DataFrame, roles: DataFrame, by: Sequence[str]) -> DataFrame:
    """How often each value occurs in the columns that ``roles`` names: numbers in ``value``, categories in ``label``."""
    none = F.lit(None)
    cells = [F.struct(F.lit(c).alias("column_name"), none.cast("string").alias("label"), _present(c).alias("value")) for c in MEASURES]
    cells += [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("label"), none.cast("double").alias("value")) for c in ANSWER_COLUMNS if c not in MEASURES]
    used = F.filter(F.array(*cells), lambda c: F.array_contains("_used", c["column_name"]) & (c["label"].isNotNull() | c["value"].isNotNull()))
    rows = df.join(roles.select(*by, F.concat("numeric", "categorical").alias("_used")), list(by))
    return rows.select(*by, F.explode(used).alias("_c")).select(*by, "_c.*").groupBy(*by, "column_name", "label", "value").agg(F.count(F.lit(1)).alias("cnt"))


def _present(c: str) -> Column:
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def counted_moments(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """numeric_moments() from value counts: means first, then central moments around them."""
    keys = list(keys)
    v, cnt, n = F.col("value"), F.col("cnt"), F.col("n")
    centre = counts.groupBy(*keys).agg(F.sum("cnt").alias("n"), F.min("value").alias("min"), F.max("value").alias("max"), F.sum(v * cnt).alias("_sum"))
    centre = centre.withColumn("mean", F.when(F.col("min") == F.col("max"), F.col("min")).otherwise(F.col("_sum") / n)).drop("_sum")
    d = v - F.col("mean")
    powers = counts.join(centre.select(*keys, "mean"), keys).groupBy(*keys).agg(F.sum(cnt * d * d).alias("_s2"), F.sum(cnt * d * d * d).alias("_s3"), F.sum(cnt * d * d * d * d).alias("_s4"))
    s2 = F.col("_s2")
    return centre.join(powers, keys).select(
        *keys, "n", "mean", "min", "max",
        F.when(n > 1, s2 / (n - 1)).alias("variance"),
        F.when(n > 1, F.sqrt(s2 / (n - 1))).alias("std"),
        F.when(s2 > 0, F.sqrt(n.cast("double")) * F.col("_s3") / (s2 * F.sqrt(s2))).alias("skewness"),
        F.when(s2 > 0, n * F.col("_s4") / (s2 * s2) - 3).alias("kurtosis"),
    )


# which of (first factor, second factor, binary factor) a row of factor_moments() has been summed over
_ALL, _FIRST, _SECOND, _BINARY, _BOTH = 7, 3, 5, 6, 1


def factor_moments(df: DataFrame, roles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Moments of a segment's first two numeric columns x and y and of x - y: over all rows, per level of each factor, and per pair of levels.

    One pass over the rows; a factor has at most 15 levels, so the result stays small however large a segment is.
    """
    texts = [c for c in ANSWER_COLUMNS if c not in MEASURES]
    rows = df.join(roles, list(by)).select(
        *by,
        _numeric_value(F.get("numeric", 0), MEASURES).alias("x"),
        _numeric_value(F.get("numeric", 1), MEASURES).alias("y"),
        _value_of(texts, F.get("multi", 0), "string").alias("a"),
        _value_of(texts, F.get("multi", 1), "string").alias("b"),
        _value_of(texts, F.get("binary", 0), "string").alias("g"),
    ).withColumn("d", F.col("x") - F.col("y"))
    keys = [F.col(k) for k in by]
    a, b, g = F.col("a"), F.col("b"), F.col("g")
    sets = [keys, [*keys, a], [*keys, b], [*keys, g], [*keys, a, b]]
    stats = [f(c).alias(f"{name}_{c}") for c in "xyd" for name, f in (("n", F.count), ("mean", F.avg), ("var", F.var_samp))]
    return rows.groupingSets(sets, *keys, a, b, g).agg(F.grouping_id().alias("_over"), *stats, (F.var_pop("x") * F.count("x")).alias("ss_x"))


def battery_results(df: DataFrame, by: Sequence[str] = BY, alpha: float = estimate.ALPHA) -> dict[str, DataFrame]:
    """Every test and estimate of the automatic battery by name: the operator's own columns, with ``variables`` joined by ' × '.

    The rows are read three times, whatever the number of tests: for the column roles, for the counts of every value,
    and for the moments per factor level. All results derive from these three small stored tables.
    """
    by = list(by)
    roles = column_roles(df, by).checkpoint()
    counts = answer_counts(df, roles, by).checkpoint()
    moments = factor_moments(df, roles, by).checkpoint()
    out: dict[str, DataFrame] = {}

    # every numeric column: value counts with their ranks serve the estimates, the rank tests and the bins
    keys = [*by, "variables"]
    ranked = cumulative_counts(counts.where(F.col("value").isNotNull()).select(*by, F.col("column_name").alias("variables"), "value", "cnt"), keys).checkpoint()
    m = counted_moments(ranked.drop("n"), keys).checkpoint()
    quartiles = quantiles_from_ranked(ranked, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n").checkpoint()
    sizes = m.select(*keys, "n")
    out["point_estimates"] = estimate.point_estimates_from(m, quartiles, keys)
    out["mean_ci"] = estimate.t_interval_from(m, keys, alpha, False)
    out["prediction_interval"] = estimate.t_interval_from(m, keys, alpha, True)
    out["variance_std_ci"] = estimate.variance_ci_from(m, keys, alpha)
    out["median_ci"] = estimate.median_ci_from(estimate.with_interval_rank(sizes, alpha), ranked, keys)
    out["proportion_ci"] = estimate.proportion_ci_from(ranked.drop("n"), keys, alpha).withColumn("error", F.lit(None).cast("string"))
    out["one_sample_ttest"] = inference.one_sample_from(m, keys, alpha=alpha)
    out["wilcoxon_signed_rank"] = inference.signed_rank_from(ranked, sizes, quartiles.select(*keys, F.col("median").alias("centre")), keys, alpha)
    out["dagostino_pearson"] = inference.dagostino_from(m, keys, alpha)
    out["shapiro_wilk"] = inference.shapiro_wilk_from(ranked.select(*keys, "value", "cnt"), sizes, keys, alpha)

    # the first two numeric columns as two samples, and as pairs
    def named(over: int, *columns: Column) -> DataFrame:
        """The moments of one grouping, for the segments that have all the named columns."""
        names = roles.select(*by, F.when(F.forall(F.array(*columns), lambda c: c.isNotNull()), F.concat_ws(" × ", *columns)).alias("variables"))
        return moments.where(F.col("_over") == over).join(names.where(F.col("variables").isNotNull()), by)

    n0, n1, f0, f1, b0 = F.get("numeric", 0), F.get("numeric", 1), F.get("multi", 0), F.get("multi", 1), F.get("binary", 0)
    both = named(_ALL, n0, n1)
    two = both.select(*keys, *[F.col(f"{s}_{c}").alias(f"{s}{i}") for i, c in ((1, "x"), (2, "y")) for s in ("n", "mean", "var")])
    out["mean_diff_ci"] = estimate.mean_diff_from(two, keys, alpha)
    out["welch_ttest"] = inference._welch_from_moments(two, keys, alpha, "n < 3")
    out["paired_ttest"] = inference.paired_from(both.select(*keys, F.col("n_d").alias("n"), F.col("mean_d").alias("mean_diff"), F.sqrt("var_d").alias("sd")), keys, alpha)
    samples = roles.where(n1.isNotNull()).select(*by, F.concat_ws(" × ", n0, n1).alias("variables"), n0.alias("_n0"), n1.alias("_n1"))
    pooled = counts.join(samples, by).where(F.col("column_name").isin(F.col("_n0"), F.col("_n1"))).groupBy(*keys, "value").agg(
        F.sum(F.when(F.col("column_name") == F.col("_n0"), F.col("cnt")).otherwise(0)).alias("c1"), F.sum("cnt").alias("cnt")
    )
    out["mann_whitney_u"] = inference.rank_sum_from(pooled, samples.select(*keys), keys, alpha)

    # numeric columns by factor level
    def levels(over: int, level: str, c: str, *columns: Column) -> DataFrame:
        return named(over, *columns).where(F.col(level).isNotNull()).select(*keys, F.col(level).alias("level"), *[F.col(f"{s}_{c}").alias(s) for s in ("n", "mean", "var")])

    out["grouped_ttest"] = _welch_of_levels(levels(_BINARY, "g", "x", n0, b0), keys)
    first = levels(_FIRST, "a", "x", n0, f0)
    out["one_way_anova"] = inference.anova_from_group_moments(first.unionByName(levels(_FIRST, "a", "y", n1, f0)), keys, alpha=alpha)
    single = F.when(F.size("numeric") == 1, n0)
    out["second_factor_anova"] = inference.anova_from_group_moments(levels(_SECOND, "b", "x", single, f1), keys, alpha=alpha)
    out["tukey_hsd"] = inference.tukey_from_group_moments(first.where("n > 0"), keys, alpha)
    cells = named(_BOTH, n0, f0, f1).where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("n_x") > 0))
    solved = inference.two_way_from_cells(cells.select(*keys, "a", "b", F.col("n_x").alias("n"), F.col("mean_x").alias("mean"), F.col("ss_x").alias("ssw")), keys, "a", "b")
    terms = named(_ALL, n0, f0, f1).select(*keys, F.explode(F.array(*map(F.lit, ("a", "b", "Residual")))).alias("term"))
    place = F.when(F.col("term") == "a", 1).when(F.col("term") == "b", 2)
    out["two_way_anova"] = terms.join(solved.withColumn("_solved", F.lit(True)), [*keys, "term"], "left").withColumns({
        "error": F.when(F.col("_solved").isNull(), F.lit("factor with one level")).otherwise(F.col("error")),
        "term": F.coalesce(F.get(F.split("variables", " × "), place), "term"),
    }).drop("_solved")

    # goodness of fit on every categorical; binned numeric columns join in where fewer than two succeeded
    categories = counts.where(F.col("label").isNotNull()).select(*by, F.col("column_name").alias("variables"), F.col("cnt").alias("count"))
    gof = inference._chi_square_vs_uniform(categories, keys, 10, 2, alpha).checkpoint()
    out["chi_square_gof"] = gof
    enough = gof.where(F.col("error").isNull()).groupBy(*by).agg(F.count(F.lit(1)).alias("_ran")).where("_ran >= 2").select(*by)
    bins = inference.bins_from_ranked(ranked.join(enough, by, "left_anti"), keys)
    out["chi_square_binned"] = inference._chi_square_vs_uniform(bins.select(*keys, "count"), keys, 20, 2, alpha)
    return out


# the estimates of each operator, in its own column order
ESTIMATES = {
    "point_estimates": ("mean", "median", "variance", "std", "se", "iqr", "range", "skewness", "kurtosis_excess", "cv_pct"),
    "mean_ci": ("mean", "lower", "upper"),
    "variance_std_ci": ("variance", "var_lower", "var_upper", "std_lower", "std_upper"),
    "median_ci": ("median", "lower", "upper"),
    "prediction_interval": ("mean", "lower", "upper"),
    "proportion_ci": ("p", "lower", "upper"),
    "mean_diff_ci": ("diff", "se", "df", "lower", "upper"),
}


def battery_table(df: DataFrame, by: Sequence[str] = BY, alpha: float = estimate.ALPHA) -> DataFrame:
    """The whole automatic battery as one comparable table: test, variables, term, statistic, p_value, significant, error.

    Estimates have one row per number, named by ``term``; a two-way ANOVA one per factor; Tukey comparisons one per pair
    of levels. A test that can't run gives a row with its error and doesn't stop the others.
    """
    by = list(by)
    null = F.lit(None)

    def row(frame: DataFrame, name: str, term: Column, statistic: Column, p: Column, error: Column) -> DataFrame:
        p = p.cast("double")
        return frame.select(
            *by, F.lit(name).alias("test"), "variables", term.cast("string").alias("term"), statistic.alias("statistic"), p.alias("p_value"), (p < alpha).alias("significant"), error.cast("string").alias("error")
        )

    parts = []
    for name, frame in battery_results(df, by, alpha).items():
        if name in ESTIMATES:
            numbers = F.array(*[F.struct(F.lit(c).alias("term"), F.col(c).alias("statistic")) for c in ESTIMATES[name]])
            frame = frame.select(*by, "variables", "error", F.explode(numbers).alias("_e"))
            parts.append(row(frame, name, F.col("_e.term"), F.col("_e.statistic"), null, F.col("error")))
        elif name == "tukey_hsd":
            parts.append(row(frame, name, F.concat_ws(" × ", "group1", "group2"), F.col("meandiff"), F.col("p_adj"), null))
        elif name == "two_way_anova":
            parts.append(row(frame.where(F.col("term") != "Residual"), name, F.col("term"), F.col("statistic"), F.col("p_value"), F.col("error")))
        elif name != "second_factor_anova":
            parts.append(row(frame, name, null, F.col("statistic"), F.col("p_value"), F.col("error")))
    return reduce(DataFrame.unionByName, parts)


def auto_analyze(df: DataFrame, by: Sequence[str] = BY, alpha: float = estimate.ALPHA) -> DataFrame:
    """The automatic battery for every segment, as one long results table."""
    return reduce(DataFrame.unionByName, battery_parts(df, by, alpha))


def battery_parts(df: DataFrame, by: Sequence[str] = BY, alpha: float = estimate.ALPHA) -> list[DataFrame]:
    """The battery's results in the shared results schema, one table per test."""
    found = battery_results(df, by, alpha)
    found["shapiro_wilk"] = found["shapiro_wilk"].withColumns({
        "error": F.when((F.col("n") < 8) & F.col("error").isNull(), F.lit("n < 8")).otherwise(F.col("error")),
        "statistic": F.when(F.col("n") >= 8, F.col("statistic")),
        "p_value": F.when(F.col("n") >= 8, F.col("p_value")),
    })
    both = F.col("n1") + F.col("n2")
    estimates = {"point_estimates": "mean", "mean_ci": "mean", "prediction_interval": "mean", "variance_std_ci": "variance", "median_ci": "median", "proportion_ci": "p"}
    parts = []

    def add(name: str, family: str, test: str | None = None, **columns) -> None:
        parts.append(_result(found[name], by, family, test or name, F.split("variables", " × "), **columns))

    for name, statistic in estimates.items():
        add(name, "point_estimation" if name == "point_estimates" else "interval_estimation", statistic=statistic, p=None)
    add("one_sample_ttest", "hypothesis_test", df1="df")
    add("wilcoxon_signed_rank", "hypothesis_test")
    add("dagostino_pearson", "normality")
    add("shapiro_wilk", "normality")
    add("mean_diff_ci", "interval_estimation", n=both, statistic="diff", df1="df", p=None)
    add("welch_ttest", "hypothesis_test", n=both, df1="df")
    add("paired_ttest", "hypothesis_test", df1="df")
    add("mann_whitney_u", "hypothesis_test", n=both)
    add("grouped_ttest", "hypothesis_test", n=both, df1="df")
    add("one_way_anova", "anova", df1="df1", df2="df2")
    add("second_factor_anova", "anova", "one_way_anova", df1="df1", df2="df2")
    add("tukey_hsd", "anova", term=F.concat_ws(" vs ", "group1", "group2"), n=F.lit(None), statistic="meandiff", p="p_adj", significant=F.col("reject"), error=None)
    add("two_way_anova", "anova", term=F.col("term"), n=F.lit(None), df1="df")
    add("chi_square_gof", "goodness_of_fit", df1="df")
    add("chi_square_binned", "goodness_of_fit", df1="df")
    return [part.withColumn("significant", _judged(F.lit(alpha))) for part in parts]


# ---------------------------------------------------------------- proposed hypotheses


def screen_hypotheses(hypotheses: DataFrame, analysis_runs: DataFrame, responses: DataFrame, columns: Sequence[str] = ANSWER_COLUMNS) -> DataFrame:
    """The first reason each proposed hypothesis cannot run on its run's survey, or valid."""
    types = classify_columns(responses, ("survey_id",), columns).select("survey_id", "column_name", "semantic_type", "distinct")
    h = hypotheses.dropDuplicates(["run_id", "task_id"]).join(analysis_runs.select("run_id", "survey_id"), "run_id")
    code = F.element_at(F.create_map(*[F.lit(x) for kv in METHOD_CODES.items() for x in kv]), F.col("method"))
    h = h.withColumn("method_code", code)
    per_var = h.select("run_id", "task_id", "survey_id", F.posexplode("variables").alias("_i", "column_name"))
    typed = per_var.join(types, ["survey_id", "column_name"], "left")
    known = F.lit(list(columns))
    var_info = typed.groupBy("run_id", "task_id").agg(
        F.bool_or(~F.array_contains(known, F.col("column_name"))).alias("_missing"),
        F.map_from_entries(F.collect_list(F.struct("_i", F.struct("semantic_type", "distinct")))).alias("_types"),
    )
    j = h.join(var_info, ["run_id", "task_id"], "left")
    t0 = F.element_at("_types", F.lit(0))
    t1 = F.element_at("_types", F.lit(1))

    def numeric(t: Column) -> Column:
        return F.coalesce(t["semantic_type"].isin("numeric_discrete", "numeric_continuous"), F.lit(False))

    def categorical(t: Column, min_levels: int, exact: int | None = None) -> Column:
        levels = (t["distinct"] == exact) if exact is not None else (t["distinct"] >= min_levels)
        return F.coalesce((t["semantic_type"] == "categorical") & levels, F.lit(False))

    arity = F.size("variables")
    m = F.col("method_code")
    type_ok = (
        F.when(m == "ttest", numeric(t0) & categorical(t1, 2, exact=2))
        .when(m == "anova", numeric(t0) & categorical(t1, 3))
        .when(m == "normality", numeric(t0))
        .when(m.isin("paired_ttest", "correlation"), numeric(t0) & numeric(t1))
        .when(m == "chi_square", categorical(t0, 2) & categorical(t1, 2))
    )
    reason = (
        F.when(F.coalesce("_missing", F.lit(False)), F.lit("missing column"))
        .when(m.isNull(), F.lit("unknown method"))
        .when(F.when(m == "normality", arity != 1).otherwise(arity != 2), F.lit("wrong arity"))
        .when(~type_ok, F.lit("wrong type"))
    )
    return j.select("run_id", "task_id", "method_code", reason.isNull().alias("valid"), reason.alias("reason"))


def suggest_hypotheses(df: DataFrame, by: Sequence[str] = BY, columns: Sequence[str] = ANSWER_COLUMNS) -> DataFrame:
    """Every default hypothesis the column types allow, per segment."""
    types = classify_columns(df, by, columns)
    order = F.lit(None).cast("int")
    for i, c in enumerate(columns):
        order = F.when(F.col("column_name") == c, F.lit(i)).otherwise(order)
    t = types.withColumn("_pos", order)
    num = t.where(F.col("semantic_type").isin("numeric_discrete", "numeric_continuous")).select(*by, F.col("column_name").alias("variable1"))
    cat = t.where(F.col("semantic_type") == "categorical").select(*by, F.col("column_name").alias("c"), "_pos", "distinct")
    multi = cat.where(F.col("distinct") >= 3).select(*by, F.col("c").alias("variable2"))
    binary = cat.where(F.col("distinct") == 2).select(*by, F.col("c").alias("variable2"))
    anova = num.join(multi, list(by)).select(*by, F.lit("anova").alias("method"), "variable1", "variable2")
    ttest = num.join(binary, list(by)).select(*by, F.lit("ttest").alias("method"), "variable1", "variable2")
    a = cat.select(*by, F.col("c").alias("variable1"), F.col("_pos").alias("_p1"))
    b = cat.select(*by, F.col("c").alias("variable2"), F.col("_pos").alias("_p2"))
    chi = a.join(b, list(by)).where(F.col("_p1") < F.col("_p2")).select(*by, F.lit("chi_square").alias("method"), "variable1", "variable2")
    norm = num.select(*by, F.lit("normality").alias("method"), "variable1", F.lit(None).cast("string").alias("variable2"))
    return anova.unionByName(chi).unionByName(ttest).unionByName(norm)


def _asked(tests: DataFrame, value: Column) -> DataFrame:
    """Per survey, the distinct values of ``value`` over its tests: one small row, sent to every task that reads responses."""
    return F.broadcast(tests.groupBy("survey_id").agg(F.collect_set(value).alias("_asked")))


def level_moments(responses: DataFrame, tests: DataFrame) -> DataFrame:
    """n, mean and variance of the measure ``v1`` per level of ``v2``, for all tests. A response is read once per factor, not per test."""
    cells = F.array(*[F.struct(F.lit(c).alias("v2"), F.col(c).cast("string").alias("level")) for c in ANSWER_COLUMNS])
    used = F.filter(cells, lambda c: F.array_contains("_asked", c["v2"]) & c["level"].isNotNull())
    rows = responses.join(_asked(tests, F.col("v2")), "survey_id").select("survey_id", F.explode(used).alias("_c"), *[_present(c).alias(c) for c in MEASURES])
    stats = [F.struct(F.lit(c).alias("v1"), F.count(c).alias("n"), F.avg(c).alias("mean"), F.var_samp(c).alias("var")) for c in MEASURES]
    found = rows.groupBy("survey_id", F.col("_c.v2").alias("v2"), F.col("_c.level").alias("level")).agg(F.array(*stats).alias("_m"))
    return tests.join(found.select("survey_id", "v2", "level", F.inline("_m")), ["survey_id", "v1", "v2"]).where("n > 0")


def level_pair_counts(responses: DataFrame, tests: DataFrame) -> DataFrame:
    """How often the levels of ``v1`` and ``v2`` (``_r``, ``_c``) occur together, for all tests. Responses alike in all columns asked for are counted first."""
    both = F.struct("v1", "v2")
    asked = _asked(tests, both).withColumn("_used", F.filter(F.lit(list(ANSWER_COLUMNS)), lambda name: F.exists("_asked", lambda p: (p["v1"] == name) | (p["v2"] == name))))
    levels = responses.join(asked.select("survey_id", "_used"), "survey_id").select("survey_id", *[F.when(F.array_contains("_used", F.lit(c)), F.col(c).cast("string")).alias(c) for c in ANSWER_COLUMNS])
    alike = levels.groupBy("survey_id", *ANSWER_COLUMNS).agg(F.count(F.lit(1)).alias("cnt"))
    pairs = alike.join(asked.select("survey_id", "_asked"), "survey_id").select("survey_id", "cnt", *ANSWER_COLUMNS, F.inline("_asked"))
    cells = pairs.select("survey_id", "v1", "v2", "cnt", _value_of(ANSWER_COLUMNS, F.col("v1"), "string").alias("_r"), _value_of(ANSWER_COLUMNS, F.col("v2"), "string").alias("_c"))
    counts = cells.where(F.col("_r").isNotNull() & F.col("_c").isNotNull()).groupBy("survey_id", "v1", "v2", "_r", "_c").agg(F.sum("cnt").alias("count"))
    return tests.join(counts, ["survey_id", "v1", "v2"])


def measure_pair_moments(responses: DataFrame, tests: DataFrame) -> DataFrame:
    """Joint moments of the measures ``v1`` and ``v2`` over complete pairs, for all tests; a pair asked for by several tests, or both ways round, is summed once."""
    size = len(MEASURES)
    first, second = [F.array_position(F.lit(list(MEASURES)), F.col(v)).cast("int") - 1 for v in ("v1", "v2")]
    tests = tests.withColumns({"_pair": F.least(first, second) * size + F.greatest(first, second), "_sign": F.when(first > second, -1).otherwise(1)})
    rows = responses.select("survey_id", F.array(*map(_present, MEASURES)).alias("_m")).join(_asked(tests, F.col("_pair")), "survey_id")
    pairs = rows.select("survey_id", "_m", F.explode("_asked").alias("_pair")).select(
        "survey_id", "_pair", F.get("_m", F.floor(F.col("_pair") / size).cast("int")).alias("x"), F.get("_m", F.col("_pair") % size).alias("y")
    )
    d = F.col("x") - F.col("y")
    found = pairs.groupBy("survey_id", "_pair").agg(
        F.count(d).alias("n"), F.avg(d).alias("_diff"), F.stddev_samp(d).alias("sd"),
        F.regr_sxy("y", "x").alias("_sxy"), F.regr_sxx("y", "x").alias("_vx"), F.regr_syy("y", "x").alias("_vy"),
    )
    return tests.join(found, ["survey_id", "_pair"]).withColumn("mean_diff", F.col("_sign") * F.col("_diff"))


def run_hypotheses(hypotheses: DataFrame, analysis_runs: DataFrame, responses: DataFrame, alpha: float = estimate.ALPHA, screened: DataFrame | None = None) -> DataFrame:
    """Run every valid proposed test on its run's survey, plus estimates of the numeric columns used.

    Identical tests asked by several runs of a survey are computed once and
    joined back to each (run, task). Invalid proposals yield a row carrying
    the screening reason as the error, so one bad proposal never stops the rest.
    The responses are reduced to four small tables of counts and moments, from
    which all tests derive. Of a factor with more than 50 levels, those with equal
    n and mean have the same Tukey comparisons: these are given for one of them,
    and rows of ``tukey_hsd_alike`` name the level that stands for each other one. ``screened`` is the result of screen_hypotheses(),
    if it is at hand.
    """
    if screened is None:
        screened = screen_hypotheses(hypotheses, analysis_runs, responses)
    h = hypotheses.dropDuplicates(["run_id", "task_id"]).join(analysis_runs.select("run_id", "survey_id", F.coalesce("alpha", F.lit(alpha)).alias("_alpha")), "run_id").join(screened, ["run_id", "task_id"]).checkpoint()
    valid = h.where("valid").select("run_id", "task_id", "survey_id", "_alpha", F.col("method_code").alias("method"), F.get("variables", 0).alias("v1"), F.get("variables", 1).alias("v2"))
    used = valid.select("run_id", "survey_id", F.explode(F.array("v1", "v2")).alias("column_name")).where(F.col("column_name").isin(*MEASURES)).distinct()
    asked = valid.withColumn("v2", F.coalesce("v2", F.lit("")))  # one-column tests have no second variable; null keys would never join
    keys = ["survey_id", "method", "v1", "v2"]
    tests = asked.select(*keys).distinct().checkpoint()

    def of(*methods: str) -> DataFrame:
        return tests.where(F.col("method").isin(*methods))

    # value counts of every measure used, with their ranks, serve the estimates and the normality tests
    skeys = ["survey_id", "column_name"]
    roles = used.groupBy("survey_id").agg(F.collect_set("column_name").alias("numeric")).withColumn("categorical", F.array().cast("array<string>"))
    counts = answer_counts(responses, F.broadcast(roles), ["survey_id"])
    ranked = cumulative_counts(counts.select(*skeys, "value", "cnt").checkpoint(), skeys).checkpoint()
    moments = counted_moments(ranked.drop("n"), skeys).checkpoint()
    quartiles = quantiles_from_ranked(ranked, skeys, {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    sizes = moments.select(*skeys, "n")
    by_level = level_moments(responses, of("ttest", "anova")).checkpoint()
    together = measure_pair_moments(responses, of("paired_ttest", "correlation")).checkpoint()
    cells = inference._with_zero_cells(level_pair_counts(responses, of("chi_square")).checkpoint(), keys)
    groups = by_level.where("method = 'anova'")
    anova = inference.anova_from_group_moments(groups, keys, alpha=alpha).checkpoint()
    compared = inference.with_alike_levels(groups.join(anova.where(F.col("p_value") < alpha), keys, "left_semi"), keys).checkpoint()

    def normality(found: DataFrame) -> DataFrame:
        return of("normality").join(found.withColumnRenamed("column_name", "v1"), ["survey_id", "v1"])

    pair = F.array("v1", "v2")
    single = F.array("v1")
    parts = [
        _result(_welch_of_levels(by_level.where("method = 'ttest'"), keys), keys, "hypothesis_test", "grouped_ttest", pair, n=F.col("n1") + F.col("n2"), df1="df"),
        _result(inference.paired_from(together.where("method = 'paired_ttest'"), keys, alpha), keys, "hypothesis_test", "paired_ttest", pair, df1="df"),
        _result(anova, keys, "anova", "one_way_anova", pair, df1="df1", df2="df2"),
        _result(
            inference.tukey_from_group_moments(compared, keys, alpha, only_significant=False), keys, "anova", "tukey_hsd", pair, term=F.concat_ws(" vs ", "group1", "group2"),
            n=F.lit(None), statistic="meandiff", p="p_adj", significant=F.col("reject"), error=None,
        ),
        _result(compared.where("level != alike"), keys, "anova", "tukey_hsd_alike", pair, term=F.concat_ws(" as ", "level", "alike"), statistic="mean", p=None, error=None),
        _result(inference.independence_from_cells(cells, keys, alpha), keys, "chi_square", "chi_square_independence", pair, df1="df"),
        _result(inference.pearson_from(together.where("method = 'correlation' AND n > 0"), keys, alpha), keys, "correlation", "pearson_test", pair, df1="df"),
        _result(normality(inference.dagostino_from(moments, skeys, alpha)), keys, "normality", "dagostino_pearson", single, significant=F.col("p_value") < alpha),
        _result(normality(inference.shapiro_wilk_from(ranked.select(*skeys, "value", "cnt"), sizes, skeys, alpha)), keys, "normality", "shapiro_wilk", single, significant=F.col("p_value") < alpha),
    ]
    results = parts[0]
    for p in parts[1:]:
        results = results.unionByName(p)
    missing = F.col("family").isNull()  # a survey without a single row gives its tests no result
    tested = asked.join(results, keys, "left").withColumns({
        "test": F.when(missing, F.col("method")).otherwise(F.col("test")),
        "variables": F.when(missing, F.array_remove(F.array("v1", "v2"), "")).otherwise(F.col("variables")),
        "error": F.when(missing, F.lit("too few data")).otherwise(F.col("error")),
        "family": F.coalesce("family", F.lit("hypothesis_test")),
        "significant": _judged(F.col("_alpha")),
    }).select("run_id", "task_id", *RESULT_COLUMNS)
    failed = h.where(~F.col("valid")).select(
        "run_id", "task_id", F.lit("screening").alias("family"), F.coalesce("method_code", "method").alias("test"), "variables",
        F.lit(None).cast("string").alias("term"), F.lit(None).cast("long").alias("n"), *[F.lit(None).cast("double").alias(c) for c in ("statistic", "df1", "df2", "p_value")],
        F.lit(None).cast("boolean").alias("significant"), F.col("reason").alias("error"),
    )
    # estimates for the numeric columns the run's valid tests use
    var = F.array("column_name")
    est = [
        _result(estimate.point_estimates_from(moments, quartiles, skeys), skeys, "point_estimation", "point_estimates", var, statistic="mean", p=None),
        _result(estimate.t_interval_from(moments, skeys, alpha, False), skeys, "interval_estimation", "mean_ci", var, statistic="mean", p=None),
        _result(estimate.variance_ci_from(moments, skeys, alpha), skeys, "interval_estimation", "variance_std_ci", var, statistic="variance", p=None),
        _result(estimate.median_ci_from(estimate.with_interval_rank(sizes, alpha), ranked, skeys), skeys, "interval_estimation", "median_ci", var, statistic="median", p=None),
        _result(estimate.t_interval_from(moments, skeys, alpha, True), skeys, "interval_estimation", "prediction_interval", var, statistic="mean", p=None),
    ]
    estimates = est[0]
    for e in est[1:]:
        estimates = estimates.unionByName(e)
    est_rows = used.join(estimates, ["survey_id", "column_name"]).select("run_id", F.lit(None).cast("long").alias("task_id"), *RESULT_COLUMNS)
    return tested.unionByName(failed).unionByName(est_rows)
