"""Entry points for delay reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtide.operators import history, profiles
from railtide.operators.ordering import get_top_k
from railtide.sources.store import Store
from railtide.sources.tables import (
    Tables,
    read_table,
    create_small_table,
    resolve_table_locations,
)


def describe_observations(spark: SparkSession, tables: Tables) -> DataFrame:
    """Summarise every numeric column of the training set, with exact quartiles."""
    return profiles.describe_columns(read_table(spark, tables, "training_rows"))


def delay_analysis_report(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    training_set: str | None = None,
) -> DataFrame:
    """Report the training set's typical delay and the impact of peak hours, hub traffic and both combined.

    ``training_set`` is the input location and defaults to the ``training_rows`` table. The report is saved as CSV
    along with the schema and summary statistics for each numeric column.
    """
    df = read_table(
        spark,
        resolve_table_locations(tables, training_rows=training_set),
        "training_rows",
    )
    columns = [
        {"column_name": name, "data_type": data_type} for name, data_type in df.dtypes
    ]
    with Store(spark, output).update() as update:
        update.replace(
            "columns",
            create_small_table(spark, columns, "column_name string, data_type string"),
            "csv",
        )
        summary = update.replace("column_summary", profiles.describe_columns(df), "csv")
        return update.replace(
            "delay_report", profiles.compute_delay_impact(df, summary), "csv"
        )


def source_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count the real, fused and synthetic rows in each collected batch."""
    return profiles.count_sources(read_table(spark, tables, "training_rows"))


def real_vs_synthetic(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compare the synthetic and measured delay distributions for each combination of flags."""
    return profiles.compare_with_synthetic(read_table(spark, tables, "training_rows"))


def punctuality_report(
    spark: SparkSession,
    tables: Tables,
    on_time_minutes: float = history.ON_TIME_MINUTES,
) -> DataFrame:
    """Report the daily train count, punctuality, mean delay, hub share of total delay and worst hour."""
    return history.compute_daily_punctuality(
        read_table(spark, tables, "real_delays"), on_time_minutes
    )


def station_delay_impact(spark: SparkSession, tables: Tables) -> DataFrame:
    """Profile each station's delays and the impact of peak hours and hub traffic."""
    return history.compute_station_impact(
        read_table(spark, tables, "real_delays"), read_table(spark, tables, "stations")
    )


def approx_station_quantiles(
    spark: SparkSession, tables: Tables, accuracy: int = history.QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate each station's delay quartiles and tail quantiles in a single pass over the full history."""
    return history.estimate_station_quantiles(
        read_table(spark, tables, "real_delays"), accuracy
    )


def hour_weekday_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate delay and severity by weekday and hour over deduplicated observations."""
    return history.compute_weekly_profile(read_table(spark, tables, "real_delays"))


def delay_tail_fit(
    spark: SparkSession, tables: Tables, above: float = history.ON_TIME_MINUTES
) -> DataFrame:
    """Test whether long delays are heavy-tailed or decay exponentially, as the synthetic generator assumes."""
    return history.fit_delay_tail(read_table(spark, tables, "real_delays"), above)


def earliest_delays(
    spark: SparkSession, tables: Tables, limit: int = 1000
) -> DataFrame:
    """Return the first ``limit`` stored observations ordered by timestamp, nulls last."""
    output_columns = ("station_id", "delay_minutes", "source", "api_timestamp")
    delays = read_table(spark, tables, "real_delays").select("id", *output_columns)
    return get_top_k(delays, [F.asc_nulls_last("api_timestamp"), "id"], limit).select(
        "id", "position", *output_columns
    )
