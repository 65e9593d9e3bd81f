"""Training set profiling: summary statistics and the effect of peak hours and the hub on delays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.operators.ordering import OrderedGroups
from railtide.operators.quantiles import compute_exact_quantiles
from railtide.sources.schemas import FLAGS, LABEL, NUMERIC_COLUMNS

MEASURED_SOURCES = ("real", "real_fused")
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe_columns(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Return counts, mean, sample standard deviation, min, max and exact quartiles, one row per numeric column."""

    def build_column_stats(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("value_count"),
            (F.count("*") - F.count(value)).alias("null_count"),
            F.avg(value).alias("mean"),
            F.stddev_samp(value).alias("std"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    summary = df.agg(
        F.array(*map(build_column_stats, columns)).alias("columns")
    ).select(F.inline("columns"))
    return summary.join(
        F.broadcast(compute_exact_quantiles(df, columns, QUARTILES)),
        "column_name",
        "left",
    ).select(
        "column_name",
        "value_count",
        "null_count",
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def compute_delay_impact(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Return one row of delay statistics, including the ratio of mean delays with and without each flag.

    The median is read from ``summary``, the output of ``describe_columns``.
    """
    peak, hub = map(F.col, FLAGS)

    def compare_means(
        name: str, condition: Column, base_name: str, base_condition: Column
    ) -> list[Column]:
        mean, base_mean = (
            F.avg(F.when(predicate, F.col(LABEL)))
            for predicate in (condition, base_condition)
        )
        ratio = F.try_divide(mean, base_mean)
        return [
            mean.alias(f"{name}_mean"),
            base_mean.alias(f"{base_name}_mean"),
            ratio.alias(f"{name}_ratio"),
        ]

    stats = df.agg(
        F.count("*").alias("row_count"),
        F.avg(LABEL).alias("mean_delay"),
        F.min(LABEL).alias("min_delay"),
        F.max(LABEL).alias("max_delay"),
        *compare_means("peak", peak == 1, "off_peak", peak == 0),
        *compare_means("hub", hub == 1, "other", hub == 0),
        *compare_means(
            "worst", (peak == 1) & (hub == 1), "best", (peak == 0) & (hub == 0)
        ),
    )
    median = (
        summary.filter(F.col("column_name") == LABEL)
        .select("p50")
        .scalar()
        .alias("median_delay")
    )
    return stats.select(*stats.columns[:2], median, *stats.columns[2:])


def count_sources(df: DataFrame) -> DataFrame:
    """Count each batch's rows by source: real, fused, synthetic or other."""
    source_by_column = {
        "real_rows": "real",
        "fused_rows": "real_fused",
        "synthetic_rows": "synthetic",
    }
    counts = df.groupBy("batch_id").agg(
        F.count("*").alias("total_rows"),
        *(
            F.count_if(F.col("source") == source).alias(name)
            for name, source in source_by_column.items()
        ),
    )
    measured_count = F.col("real_rows") + F.col("fused_rows")
    return counts.withColumns(
        {
            "other_rows": F.col("total_rows")
            - measured_count
            - F.col("synthetic_rows"),
            "measured_share": measured_count / F.col("total_rows"),
        }
    )


def compare_with_synthetic(df: DataFrame) -> DataFrame:
    """Compare measured and synthetic delays per flag combination, with the exact Kolmogorov-Smirnov statistic."""
    samples = {
        "measured": F.col("source").isin(*MEASURED_SOURCES),
        "synthetic": F.col("source") == "synthetic",
    }
    peak, hub = map(F.col, FLAGS)
    counts = (
        df.filter(F.col(LABEL).isNotNull() & peak.isin(0, 1) & hub.isin(0, 1))
        .filter(samples["measured"] | samples["synthetic"])
        .groupBy(*FLAGS, LABEL)
        .agg(
            *(F.count_if(in_sample).alias(name) for name, in_sample in samples.items())
        )
    )
    ordered = OrderedGroups.sliced(counts, FLAGS, [LABEL])
    group_totals = ordered.rows.groupBy(*FLAGS).agg(
        *(F.sum(name).alias(f"{name}_rows") for name in samples),
        *(
            F.try_divide(F.sum(F.col(name) * F.col(LABEL)), F.sum(name)).alias(
                f"{name}_mean"
            )
            for name in samples
        ),
    )
    cumulative_counts = ordered.running(
        sums={f"{name}_up_to": F.col(name) for name in samples}
    ).rows
    measured_cdf, synthetic_cdf = (
        F.try_divide(f"{name}_up_to", f"{name}_rows") for name in samples
    )
    return (
        cumulative_counts.join(F.broadcast(group_totals), list(FLAGS))
        .groupBy(*group_totals.columns)
        .agg(F.max(F.abs(measured_cdf - synthetic_cdf)).alias("max_share_gap"))
    )
