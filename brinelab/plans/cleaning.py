"""Missing-value profiling and imputation for the passenger table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, desc

from brinelab.functions.numeric import finite
from brinelab.functions.text import collapse_values, regex_extract
from brinelab.operators.distributions import quantiles
from brinelab.operators.missing import (
    fill_with_group_median,
    fill_with_mode,
    flag_missing,
    missing_profile,
)
from brinelab.operators.shaping import union_tables, union_with_label
from brinelab.operators.statistics import describe
from brinelab.sources.files import Outputs
from brinelab.sources.tables import read_table

AGE_IMPUTATION_KEYS = ["pclass", "sex"]
# A title is the word between a space and a full stop. Those in RARE_TITLES are too infrequent to learn from.
TITLE_PATTERN = r" ([A-Za-z]+)\."
RARE_TITLES = (
    "Lady",
    "Countess",
    "Capt",
    "Col",
    "Don",
    "Dr",
    "Major",
    "Rev",
    "Sir",
    "Jonkheer",
    "Dona",
)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of the raw and modelling tables."""
    table_names = ("passengers", "wide_compounds", "descriptors")
    return union_with_label(
        {
            name: missing_profile(read_table(spark, data_dir, name))
            for name in table_names
        },
        "table_name",
    )


def group_median_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and median age by class and sex, the groups used to impute missing ages."""
    passengers_df = read_table(spark, data_dir, "passengers").dropna(
        subset=AGE_IMPUTATION_KEYS
    )
    counts_df = passengers_df.groupBy(*AGE_IMPUTATION_KEYS).agg(
        count("*").alias("n_rows"), count(finite("age")).alias("n_known")
    )
    return counts_df.join(
        quantiles(passengers_df, "age", {"median_age": 0.5}, AGE_IMPUTATION_KEYS),
        AGE_IMPUTATION_KEYS,
        "left",
    )


def survival_by_cabin_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare survival rates with and without a known cabin, to check whether missingness is informative."""
    groups = flag_missing(read_table(spark, data_dir, "passengers"), "cabin").groupBy(
        "cabin_missing"
    )
    return groups.agg(
        count("*").alias("n_rows"), avg("survived").alias("survival_rate")
    )


def passenger_cleaning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute ``embarked`` with its mode and ``age`` with the group median, flag missing cabins, and extract titles.

    Writes ``clean_passengers`` and the before/after reports ``missing_values`` and ``age_summary``.
    """
    outputs = Outputs(spark, out_dir)
    raw_df = read_table(spark, data_dir, "passengers")
    imputed_df = fill_with_group_median(
        fill_with_mode(raw_df, "embarked"), "age", AGE_IMPUTATION_KEYS
    )
    title = collapse_values(
        regex_extract(col("full_name"), TITLE_PATTERN), RARE_TITLES, "Rare"
    )
    clean_df = outputs.table(
        "clean_passengers", flag_missing(imputed_df, "cabin").withColumn("title", title)
    )

    profiles = {"before": missing_profile(raw_df), "after": missing_profile(clean_df)}
    outputs.report(
        "missing_values",
        union_with_label(profiles, "stage"),
        desc("stage"),
        "column_name",
    )
    ages_df = union_tables(
        [
            raw_df.selectExpr("age AS age_before"),
            clean_df.selectExpr("age AS age_after"),
        ]
    )
    outputs.report("age_summary", describe(ages_df), desc("column_name"))
    return clean_df
