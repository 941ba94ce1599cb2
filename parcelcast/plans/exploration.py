"""Build the full exploratory data analysis report from export files, without training a model."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, inline, lit, struct
from pyspark.sql.types import StringType

from parcelcast.functions.outcomes import has_valid_label
from parcelcast.operators import distributions, profile
from parcelcast.operators.correlation import correlation_matrix
from parcelcast.plans.history import History
from parcelcast.plans.profiling import PAIRED_MEASURES, SUMMARISED_RATIOS
from parcelcast.runtime import materialize, resolve_output_dir, run_concurrently
from parcelcast.schema import CATEGORIES, CODES, INDICATORS, MEASURES, SEGMENTS
from parcelcast.sources.export_files import (
    accepted_records,
    parse_lines,
    read_export_lines,
    refused_lines,
)
from parcelcast.sources.publish import publish_table

# Maps each report section to the key columns that uniquely identify its rows.
SECTION_KEYS = {
    "shipment_profile_report": ("column_name",),
    "duplicate_row_count": (),
    "value_shares": ("column_name", "category"),
    "outcome_crosstab": ("column_name", "category"),
    "measure_histograms": ("column_name", "bin_no"),
    "box_stats": ("column_name",),
    "measure_correlations": ("column_a", "column_b"),
    "pair_density": ("column_x", "column_y", "bin_x", "bin_y", "label"),
    "class_density": ("column_name", "label", "point_no"),
    "encoded_correlations": ("column_a", "column_b"),
    "derived_feature_summary": ("column_name",),
    "ratio_histograms": ("column_name", "bin_no"),
}


def explore_shipment_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the export files and return the statistics of all twelve report sections in long format.

    Each row is keyed by ``section``, ``entry`` (the section's key values joined with ``|``) and
    ``statistic``. Each section is also written as a table under ``profile``, and invalid lines go to
    ``quarantined_lines``. All sections except the column profile and duplicate count use deduplicated records.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    parsed_df = materialize(parse_lines(read_export_lines(spark, data_dir)))
    publish_table(refused_lines(parsed_df), f"{base_dir}/quarantined_lines")
    valid_df = accepted_records(parsed_df)
    deduped_df = materialize(valid_df.distinct())
    labelled_df = deduped_df.filter(has_valid_label())
    features_df = History.prepare(deduped_df).features
    encoded_cols = ["id", *MEASURES, *CODES, *INDICATORS, "label"]
    section_builders = {
        "shipment_profile_report": lambda: profile.profile_columns(valid_df),
        "duplicate_row_count": lambda: profile.count_duplicates(valid_df),
        "value_shares": lambda: profile.category_shares(
            deduped_df, [*CATEGORIES, "label"]
        ),
        "outcome_crosstab": lambda: profile.outcomes_by_category(labelled_df, SEGMENTS),
        "measure_histograms": lambda: distributions.automatic_histograms(
            deduped_df, MEASURES
        ),
        "box_stats": lambda: distributions.box_statistics(deduped_df, MEASURES),
        "measure_correlations": lambda: correlation_matrix(
            deduped_df, [*MEASURES, "label"]
        ),
        "pair_density": lambda: distributions.pair_grid_counts(
            labelled_df, PAIRED_MEASURES
        ),
        "class_density": lambda: distributions.class_density_curves(
            labelled_df, PAIRED_MEASURES
        ),
        "encoded_correlations": lambda: correlation_matrix(
            features_df, encoded_cols
        ).drop("row_count"),
        "derived_feature_summary": lambda: profile.describe_numbers(
            features_df, SUMMARISED_RATIOS
        ),
        "ratio_histograms": lambda: distributions.fixed_histograms(
            features_df, SUMMARISED_RATIOS
        ),
    }

    def publish_section(name: str) -> DataFrame:
        return _unpivot_section(
            name, publish_table(section_builders[name](), f"{base_dir}/profile/{name}")
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(publish_section, name) for name in SECTION_KEYS)
        ),
    )


def _unpivot_section(name: str, section_df: DataFrame) -> DataFrame:
    key_cols, stat_structs = SECTION_KEYS[name], []
    for field in section_df.drop(*key_cols).schema:
        number, text = (
            (None, col(field.name))
            if field.dataType == StringType()
            else (col(field.name), None)
        )
        value_cols = lit(number).cast("double").alias("number_value"), lit(text).cast(
            "string"
        ).alias("text_value")
        stat_structs.append(struct(lit(field.name).alias("statistic"), *value_cols))
    entry_key = concat_ws("|", *(col(key).cast("string") for key in key_cols))
    return section_df.select(
        lit(name).alias("section"),
        entry_key.alias("entry"),
        inline(array(*stat_structs)),
    )
