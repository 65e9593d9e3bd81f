"""Document quality classifier with hierarchical empirical Bayes priors for host and path.

A logistic regression scores each document from its text features. These scores, or labels where available, are
aggregated into a posterior positive rate per host, shrunk towards the corpus base rate, and per path, shrunk towards
the host's rate. The shrinkage at each level is estimated from the between-group variance. The path posterior then
replaces the corpus base rate as the document's prior.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.functions.basics import evaluate_once, total
from railtide.functions.draws import DEFAULT_SEED
from railtide.llm.quality_rules import text_counts
from railtide.llm.sampling import bounded_sample
from railtide.llm.scratch import persist_to_scratch
from railtide.operators.skew import join_with_skew_handling

# Bounds on the prior strength, as a pseudo-count of documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1e6

_RATIO_FEATURES = (
    ("n_symbols", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_stop_words", "n_words"),
    ("n_capital_runs", "n_words"),
    ("n_lines", "n_words"),
    ("n_words", "word_chars"),
    ("n_non_letters", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_bullet_lines", "n_lines"),
    ("n_ellipsis_lines", "n_lines"),
)
_LENGTH_THRESHOLDS = (10, 20, 40, 80)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
    max_training_rows: int = 100_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score every document, given ``labels`` of ``(doc_id, quality)`` for a subset, where 1 is good and 0 is bad.

    ``host`` and ``path`` identify a document's origin, e.g. ``urls.extract_host`` and ``urls.extract_top_folder``
    applied to its URL. The regression is fitted on at most ``max_training_rows`` labelled documents, sampled by a
    seeded hash. All other statistics use every document. Returns one row per input row with ``doc_id``, ``host``,
    ``path``, ``text_score`` (from the text alone), ``host_quality`` and ``path_quality`` (leave-one-out posteriors),
    ``score``, and ``kept`` (``score >= threshold``).

    A null host or path forms its own group. Null text or text without words scores 0; long text is not truncated.
    Null labels are ignored, multiple labels for one id are averaged, and a null id is unlabelled. Unless the training
    sample has both classes, the text score falls back to the smoothed positive rate. Duplicate rows are each counted
    and get the same score, empty input returns no rows, and other columns are ignored.
    """
    doc_features = docs.select(
        "doc_id",
        _to_column(host).cast("string").alias("host"),
        _to_column(path).cast("string").alias("path"),
        evaluate_once(text_counts(), _build_features).alias("features"),
    )
    mean_labels = labels.groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("double")).alias("label")
    )
    df = persist_to_scratch(
        join_with_skew_handling(doc_features, mean_labels, "doc_id")
    )
    text_log_odds = F.coalesce(
        _fit_log_odds(df, max_training_rows, seed), F.lit(-math.inf)
    )
    df = df.select(
        "doc_id",
        "host",
        "path",
        text_log_odds.alias("text_odds"),
        F.coalesce("label", _sigmoid(text_log_odds)).alias("evidence"),
        F.xxhash64("host").alias("host_key"),
        F.xxhash64(F.xxhash64("host"), "path").alias("path_key"),
    )
    df, base_rate = _with_site_posteriors(df)
    score = _sigmoid(
        F.col("text_odds") + _logit(F.col("path_quality")) - _logit(F.lit(base_rate))
    )
    return df.select(
        "doc_id",
        "host",
        "path",
        _sigmoid(F.col("text_odds")).alias("text_score"),
        "host_quality",
        "path_quality",
        score.alias("score"),
        (score >= threshold).alias("kept"),
    )


def _build_features(counts: Column) -> Column:
    """Shares from 0 to 1, and how far the length falls short of several steps; null without words."""
    ratios = [
        F.least(F.try_divide(counts[numerator], counts[denominator]), F.lit(1.0))
        for numerator, denominator in _RATIO_FEATURES
    ]
    shortfalls = [
        F.greatest(1 - counts["n_words"] / threshold, F.lit(0.0))
        for threshold in _LENGTH_THRESHOLDS
    ]
    return F.when(counts["n_words"] > 0, F.array(*ratios, *shortfalls))


def _fit_log_odds(df: DataFrame, max_rows: int, seed: int) -> Column:
    """Fit a logistic regression and return its log odds as an expression over ``features``."""
    labelled = df.filter(F.col("label").isNotNull() & F.col("features").isNotNull())
    sample = bounded_sample(labelled, max_rows, seed, "doc_id", "features")
    training_data = persist_to_scratch(
        sample.select("features", F.round("label").alias("label"))
    )
    n_rows, n_positive = training_data.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positive in (0, n_rows):
        return F.when(
            F.col("features").isNotNull(),
            math.log((n_positive + 1) / (n_rows - n_positive + 1)),
        )
    regression = LogisticRegression(regParam=1e-4, maxIter=40)
    model = regression.fit(
        training_data.withColumn("features", array_to_vector(F.col("features")))
    )
    weights = model.coefficients.toArray().tolist()
    return model.intercept + total(
        weight * F.col("features")[index] for index, weight in enumerate(weights)
    )


def _with_site_posteriors(df: DataFrame) -> tuple[DataFrame, float]:
    """Return ``df`` with ``host_quality`` and ``path_quality`` added, and the corpus base rate of good documents."""
    evidence = F.col("evidence")
    sums = [F.sum(name).alias(name) for name in ("n", "good", "squares")]
    doc_stats = df.withColumns(
        {"n": F.lit(1.0), "good": evidence, "squares": evidence**2}
    )
    path_stats = persist_to_scratch(
        doc_stats.groupBy("host_key", "path_key").agg(*sums)
    )
    host_stats = path_stats.groupBy("host_key").agg(*sums)
    n, positives, _ = (value or 0.0 for value in path_stats.agg(*sums).first())
    base_rate = (positives + 1) / (n + 2)

    parent_stats = host_stats.select(
        "host_key", F.col("n").alias("parent_n"), F.col("good").alias("parent_good")
    )
    path_stats = join_with_skew_handling(path_stats, parent_stats, "host_key")
    host_strength = estimate_prior_strength(
        host_stats.withColumns(
            {"parent_n": F.lit(max(n, 1.0)), "parent_good": F.lit(positives)}
        )
    )
    path_strength = estimate_prior_strength(path_stats)

    def compute_posterior(
        sum_col: str, count_col: str, prior: Column | float, strength: float
    ) -> Column:
        return (F.col(sum_col) - evidence + strength * prior) / (
            F.col(count_col) - 1 + strength
        )

    host_quality = compute_posterior(
        "parent_good", "parent_n", base_rate, host_strength
    )
    posteriors = {
        "host_quality": host_quality,
        "path_quality": compute_posterior("good", "n", host_quality, path_strength),
    }
    return (
        join_with_skew_handling(
            df, path_stats.drop("host_key"), "path_key"
        ).withColumns(posteriors),
        base_rate,
    )


def estimate_prior_strength(group_stats: DataFrame) -> float:
    """Estimate the prior's pseudo-count as the ratio of within-group to between-group variance.

    Each row holds a group's count ``n``, sum ``good`` and sum of ``squares``, plus ``parent_n`` and ``parent_good``.
    Both variances are method-of-moments estimates. Groups that differ only by sampling noise get maximum shrinkage.
    """
    n = F.col("n")
    positives = F.col("good")
    parent_n = F.col("parent_n")
    ss_within, dof_within, ss_between, dof_between, weight = group_stats.agg(
        F.sum(F.col("squares") - positives**2 / n),
        F.sum(n - 1),
        F.sum(n * (positives / n - F.col("parent_good") / parent_n) ** 2),
        F.sum(1 - n / parent_n),
        F.sum(n - n**2 / parent_n),
    ).first()
    if not dof_within or not weight:
        return STRONGEST_PRIOR
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / weight
    return (
        min(max(var_within / var_between, WEAKEST_PRIOR), STRONGEST_PRIOR)
        if var_between > 0
        else STRONGEST_PRIOR
    )


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(probability: Column) -> Column:
    clipped = F.greatest(F.least(probability, F.lit(1 - 1e-9)), F.lit(1e-9))
    return F.log(clipped / (1 - clipped))
