"""Extraction pipeline stages shared by all jobs."""

from __future__ import annotations

from functools import cached_property
from threading import Lock
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stayline.operators import cohort, events, filling, series
from stayline.operators.joins import MAX_BROADCAST_STAYS, EventFilter, filter_by_stays
from stayline.schema import DEMOGRAPHICS
from stayline.session import run_concurrently
from stayline.sources.scratch import materialize, materialize_series
from stayline.sources.tables import Records
from stayline.study import DEFAULT_STUDY, Study


class Dataset(NamedTuple):
    """Extraction output: model-ready `rows`, and all cohort `stays` with series length and verdict."""

    rows: DataFrame
    stays: DataFrame


def bin_events(long_events: DataFrame, study: Study) -> DataFrame:
    """Pivot and bin events into one row per stay and non-empty bin, without imputation."""
    observations = series.pivot(long_events, study.items)
    return series.bin_observations(observations, study.bin_minutes, study.shifted)


def fill_series(bins: DataFrame, demographics: DataFrame, study: Study) -> DataFrame:
    """Impute missing values with the study's fill strategy and join demographics to the bins.

    Demographics are constant within a stay, so they are imputed before the join. Directional fills
    run only on stays that have demographics.
    """
    if study.fill in filling.DIRECTIONAL_FILL_STRATEGIES:
        bins = filter_by_stays(bins, demographics)
    return series.attach_demographics(
        filling.impute(bins, study.fill, study.normals),
        filling.fill_constants(
            demographics.select(*DEMOGRAPHICS), study.fill, study.normals
        ),
    )


def finish_series(
    bins: DataFrame, classified_stays: DataFrame, study: Study
) -> DataFrame:
    """Build model-ready rows for the kept stays. Clipping runs last so it also covers imputed values."""
    return filling.clip(
        fill_series(bins, series.kept_stays(classified_stays), study), study.bounds
    )


def assemble_dataset(bins: DataFrame, demographics: DataFrame, study: Study) -> Dataset:
    """Classify stays by length and build the dataset. Materialize `bins` first, as it is read twice."""
    classified = materialize(
        series.classify_stay_lengths(
            demographics, bins, study.min_bins, study.max_bins
        ),
        "stays",
    )
    return Dataset(finish_series(bins, classified, study), classified)


def dataset_from_events(
    demographics: DataFrame, long_events: DataFrame, study: Study
) -> Dataset:
    """Build the dataset from a previously saved cohort and cleaned events."""
    return assemble_dataset(
        materialize_series(bin_events(long_events, study), "bins"), demographics, study
    )


class _LockedCachedProperty(cached_property):
    """Thread-safe cached property. Concurrent callers block instead of recomputing the value."""

    def __get__(self, run: Extraction | None, owner: type | None = None) -> Any:
        if run is None:
            return self
        with run.locks.setdefault(self.attrname, Lock()):
            return super().__get__(run, owner)


class Extraction:
    """Extraction pipeline for one study. Each stage is built lazily and only once.

    If the cohort is small enough to broadcast, events are filtered on read. Filtering by a larger
    cohort would shuffle raw events by stay, so they are first aggregated to minutes and bins. The
    stages from `resolved` to `stored_bins` may therefore include non-cohort stays until `of_cohort`
    or the demographics join removes them.
    """

    def __init__(self, records: Records, study: Study = DEFAULT_STUDY) -> None:
        self.records = records
        self.study = study
        self.locks: dict[str, Lock] = {}

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
    ) -> Extraction:
        """Create an extraction from the raw Parquet tables in `data_dir`."""
        return cls(Records.read(spark, data_dir), study)

    @_LockedCachedProperty
    def eligible_stays(self) -> DataFrame:
        """Encoded stays within the study's age range."""
        encoded = cohort.encode_stays(self.records.patient)
        return cohort.filter_by_age(encoded, self.study.min_age, self.study.max_age)

    @_LockedCachedProperty
    def stays(self) -> DataFrame:
        """Encoded cohort stays, with all input columns and the diagnosis still as a string."""
        selected = cohort.filter_single_stay_patients(self.eligible_stays)
        return materialize(
            selected if self.records.keyed else cohort.first_row_per_stay(selected),
            "stays",
        )

    @_LockedCachedProperty
    def dictionary(self) -> DataFrame:
        """Lookup table mapping the cohort's diagnosis strings to codes."""
        return cohort.build_diagnosis_dictionary(self.stays)

    @_LockedCachedProperty
    def cohort(self) -> DataFrame:
        """Numerically encoded cohort table."""
        return cohort.encode_diagnoses(self.stays, self.dictionary)

    def of_cohort(self, rows: DataFrame) -> DataFrame:
        """Filter aggregated rows to cohort stays."""
        return filter_by_stays(rows, self.stays)

    @_LockedCachedProperty
    def cohort_filter(self) -> EventFilter:
        """Filter that restricts raw events to cohort stays."""
        return EventFilter(self.stays, MAX_BROADCAST_STAYS, stored=True)

    @_LockedCachedProperty
    def lab_events(self) -> DataFrame:
        """Cleaned lab events for all stays."""
        return events.clean_lab(self.records.lab, self.study.lab_names)

    @_LockedCachedProperty
    def nurse_events(self) -> DataFrame:
        """Cleaned nurse charting events for all stays."""
        study = self.study
        return events.clean_charting(
            self.records.charting, study.charting_labels, study.charting_names
        )

    @_LockedCachedProperty
    def events(self) -> DataFrame:
        """The study's lab and charting events for all stays, including their raw columns."""
        return events.select_study_events(
            self.records.lab, self.records.charting, self.study
        )

    @_LockedCachedProperty
    def wanted_events(self) -> DataFrame:
        """Study events, pre-filtered to the cohort if it is small enough to broadcast."""
        return self.cohort_filter.thin(self.events)

    @_LockedCachedProperty
    def resolved(self) -> DataFrame:
        """Events deduplicated to one value per stay, minute and variable."""
        return events.resolve_duplicates(
            events.filter_by_items(self.wanted_events, self.study.items)
        )

    @_LockedCachedProperty
    def observations(self) -> DataFrame:
        """Wide-format time series with one row per stay and minute."""
        return series.pivot(self.wanted_events, self.study.items)

    @_LockedCachedProperty
    def bins(self) -> DataFrame:
        """Wide-format time series with one row per stay and bin, before imputation."""
        return bin_events(self.wanted_events, self.study)

    @_LockedCachedProperty
    def stored_bins(self) -> DataFrame:
        """Materialized `bins`, for steps that read it more than once."""
        return materialize_series(self.bins, "bins")

    def judge(self, bins: DataFrame) -> DataFrame:
        """Return `stays` with each stay's bin count and length verdict, given `bins` or `stored_bins`."""
        return series.classify_stay_lengths(
            self.stays, bins, self.study.min_bins, self.study.max_bins
        )

    @_LockedCachedProperty
    def kept_stays(self) -> DataFrame:
        """Cohort stays whose series length is within the study's limits."""
        return materialize(series.kept_stays(self.judge(self.stored_bins)), "stays")

    @_LockedCachedProperty
    def dataset(self) -> Dataset:
        """Final output of the extraction."""
        spark = self.records.patient.sparkSession
        bins, stays = run_concurrently(
            spark, lambda: self.stored_bins, lambda: self.cohort
        )
        return assemble_dataset(bins, stays, self.study)
