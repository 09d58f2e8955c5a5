"""Point-in-time values as of the end of each hour, for backtesting predictions without look-ahead bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_list, expr, greatest, when

from stayline.functions.measures import bin_index
from stayline.functions.templates import apply_template, literal, quoted
from stayline.operators.events import has_stay_and_offset, filter_plausible
from stayline.operators.joins import filter_by_stays
from stayline.partitioning import repartition_by_input_size
from stayline.plans.stages import Extraction
from stayline.schema import ENTRY_OFFSET, ITEM, OFFSET, STAY_ID, VALUE
from stayline.study import DEFAULT_STUDY, Study


def get_point_in_time_values(
    events_df: DataFrame, bins_df: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each bin's last minute as `cutoff`, along with every variable's value as of that minute.

    An event becomes available at the later of its observation and entry offsets. Among the events
    available by the cutoff, the latest observation is used, with ties broken by the largest value.

    Events are pre-aggregated by the bin in which they became available, then assigned to the stay's first
    dataset bin at or after it. Series length is bounded in the dataset, so the per-stay window is also
    bounded, regardless of how many events a stay has.
    """
    latest_value_exprs = (
        expr(
            f"max(struct({OFFSET}, {VALUE})) FILTER (WHERE {ITEM} = {literal(item)}) AS {quoted(name)}"
        )
        for item, name in zip(study.items, study.variables)
    )
    latest_per_bin_df = (
        events_df.where(has_stay_and_offset())
        .withColumn("known_at", greatest(OFFSET, ENTRY_OFFSET))
        .groupBy(STAY_ID, bin_index("known_at", study.bin_minutes).alias("known_in"))
        .agg(*latest_value_exprs)
    )
    stay_bins_df = (
        repartition_by_input_size(bins_df, STAY_ID)
        .groupBy(STAY_ID)
        .agg(collect_list(OFFSET).alias("bins"))
    )
    next_bin = array_min(
        F.filter("bins", lambda bin_number: bin_number >= col("known_in"))
    )
    aligned_df = (
        latest_per_bin_df.join(stay_bins_df, STAY_ID)
        .select(STAY_ID, next_bin.alias(OFFSET), *study.variables)
        .dropna(subset=OFFSET)
    )

    cutoff = col(OFFSET) * study.bin_minutes + when(col(OFFSET) < 0, 0).otherwise(
        study.bin_minutes - 1
    )
    as_of_template = (
        f"(max({{0}}) OVER (PARTITION BY {STAY_ID} ORDER BY {OFFSET})).{VALUE}"
    )
    return (
        repartition_by_input_size(
            aligned_df.unionByName(
                bins_df.select(STAY_ID, OFFSET), allowMissingColumns=True
            ),
            STAY_ID,
        )
        .groupBy(STAY_ID, OFFSET)
        .agg(*apply_template(study.variables, "max({0})"))
        .select(
            STAY_ID,
            OFFSET,
            cutoff.alias("cutoff"),
            *apply_template(study.variables, as_of_template),
        )
    )


def values_known_each_hour(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Run `get_point_in_time_values` for every dataset row, using plausible events. Glucose is not shifted."""
    extraction = Extraction.read(spark, data_dir, study)
    return get_point_in_time_values(
        filter_plausible(extraction.wanted_events),
        filter_by_stays(extraction.stored_bins, extraction.kept_stays),
        study,
    )
