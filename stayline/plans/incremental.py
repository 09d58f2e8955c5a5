"""Incrementally update a stored cohort and dataset, at a cost proportional to the new data.

Each load is one atomic commit to a `TableStore`. A failed load has no effect and can be retried.
Loads are idempotent, so applying one again changes nothing.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import asdict
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from stayline.operators import cohort, series
from stayline.operators.joins import filter_by_stays
from stayline.partitioning import hash_join
from stayline.plans.stages import Extraction, finish_series
from stayline.schema import (
    COHORT,
    DIAGNOSIS_CODES,
    LOADED_AT,
    PERSON_ID,
    STAY_ID,
    dataset_columns,
    series_columns,
)
from stayline.session import run_concurrently
from stayline.sources.scratch import (
    materialize,
    materialize_series,
    create_scratch_folder,
)
from stayline.sources.table_store import (
    Commit,
    MinutesTable,
    StayTable,
    Table,
    TableStore,
)
from stayline.sources.tables import REJECTED_COLUMNS, REJECTED_LINES, Records
from stayline.sources.versions import fingerprint
from stayline.study import DEFAULT_STUDY, Study

DEFAULT_CUTOFF = datetime(2024, 1, 1)

# All stays in the study's age range, including those excluded from the cohort, so that a patient's
# third stay can still be matched to the first two.
KNOWN_STAYS = Table("known_stays", {STAY_ID: "bigint", PERSON_ID: "string"})
DIAGNOSIS_DICTIONARY = Table("diagnoses", DIAGNOSIS_CODES)
COHORT_MEMBERS = StayTable("cohort", COHORT, by_stay=True)
REJECTED = Table(REJECTED_LINES, REJECTED_COLUMNS)


class CohortChange(NamedTuple):
    """The cohort rows inserted by a load and the IDs of the stays it deleted."""

    inserted: DataFrame
    deleted: DataFrame


class StoredCohort:
    """A cohort updated incrementally with new stays. Diagnosis codes never change once assigned."""

    tables = (KNOWN_STAYS, DIAGNOSIS_DICTIONARY, COHORT_MEMBERS)

    def __init__(self, store: TableStore, study: Study = DEFAULT_STUDY) -> None:
        self.store = store
        self.study = study

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, study: Study = DEFAULT_STUDY
    ) -> StoredCohort:
        """Open a cohort stored in a dedicated folder, which need not exist yet."""
        return cls(TableStore(spark, root, cls.tables), study)

    def read(self) -> DataFrame:
        """Return the current snapshot of the cohort."""
        return self.store.read(COHORT_MEMBERS)

    def merge(self, patient: DataFrame) -> CohortChange:
        """Merge raw patient rows into the cohort, ignoring previously merged stays."""
        with _commit(self.store, self.study) as commit:
            change = self.merge_into(commit, patient)
        self.store.compact()
        return change

    def merge_into(self, commit: Commit, patient: DataFrame) -> CohortChange:
        """Merge raw patient rows as part of an existing commit. See `merge`."""
        known_stays_df = self.store.read(KNOWN_STAYS)
        dictionary_df = self.store.read(DIAGNOSIS_DICTIONARY)
        eligible_df = cohort.filter_by_age(
            cohort.encode_stays(patient), self.study.min_age, self.study.max_age
        )
        new_stays_df = eligible_df.dropna(subset=[STAY_ID, PERSON_ID]).join(
            known_stays_df.select(STAY_ID), STAY_ID, "left_anti"
        )
        single_stays_df = cohort.first_row_per_stay(
            cohort.filter_single_stay_patients(new_stays_df)
        )
        new_members_df, written_stays_df, next_code = run_concurrently(
            self.store.spark,
            lambda: materialize(
                single_stays_df.join(
                    known_stays_df.select(PERSON_ID).distinct(), PERSON_ID, "left_anti"
                ),
                "stays",
            ),
            lambda: commit.write(KNOWN_STAYS, new_stays_df),
            dictionary_df.count,
        )
        readmitted_df = known_stays_df.join(
            written_stays_df.select(PERSON_ID).distinct(), PERSON_ID, "left_semi"
        )
        deleted_df = filter_by_stays(self.read().select(STAY_ID), readmitted_df)

        unmapped_df = new_members_df.join(dictionary_df, "diagnosis", "left_anti")
        new_codes_df = commit.write(
            DIAGNOSIS_DICTIONARY,
            cohort.build_diagnosis_dictionary(unmapped_df, next_code),
        )
        encoded_df = cohort.encode_diagnoses(
            new_members_df, dictionary_df.unionByName(new_codes_df)
        )
        return CohortChange(
            commit.write(COHORT_MEMBERS, encoded_df, clear=deleted_df), deleted_df
        )


def minutes_table(study: Study) -> MinutesTable:
    """Define the table of per-load `pivot_partial` rows. It covers all stays, as events arrive long before patient rows."""
    return MinutesTable("minutes", series_columns(study.variables))


def dataset_table(study: Study) -> StayTable:
    """Define the table of model-ready rows, which are overwritten per stay."""
    return StayTable("dataset", dataset_columns(study.variables))


def rebuild_stays(partials: DataFrame, members: DataFrame, study: Study) -> DataFrame:
    """Rebuild the dataset rows for the given cohort `members` from their full minute-level history."""
    observations_df = series.merge_partials(partials)
    bins_df = materialize_series(
        series.bin_observations(observations_df, study.bin_minutes, study.shifted),
        "bins",
    )
    classified_df = series.classify_stay_lengths(
        members, bins_df, study.min_bins, study.max_bins
    )
    return finish_series(
        bins_df, materialize(classified_df.where("verdict = 'kept'"), "stays"), study
    )


class StoredDataset:
    """An hourly dataset updated incrementally with new stays and late-arriving events.

    Only the stays affected by a load are rebuilt, and always in full: a single late event can shift a
    glucose result into another hour or push a series over the length limit.
    """

    def __init__(
        self, spark: SparkSession, root: str, study: Study = DEFAULT_STUDY
    ) -> None:
        self.study = study
        self._minutes = minutes_table(study)
        self._dataset = dataset_table(study)
        self.store = TableStore(
            spark, root, [*StoredCohort.tables, self._minutes, self._dataset, REJECTED]
        )
        self.cohort = StoredCohort(self.store, study)

    def read(self) -> DataFrame:
        """Return the current snapshot of the dataset."""
        return self.store.read(self._dataset)

    def rejected_lines(self) -> DataFrame:
        """Return the lines that CSV loads rejected for having extra fields, deduplicated per file."""
        return self.store.read(REJECTED).distinct()

    def apply(self, batch: Records) -> DataFrame:
        """Merge new rows from the three raw tables and return the IDs of the affected stays."""
        partials_df = series.pivot_partial(
            Extraction(batch, self.study).events, self.study.items
        )
        with _commit(self.store, self.study) as commit:
            change, new_minutes_df = run_concurrently(
                self.store.spark,
                lambda: self.cohort.merge_into(commit, batch.patient),
                lambda: commit.write(self._minutes, partials_df),
            )
            changed_stays_df = change.inserted.select(STAY_ID).union(change.deleted)
            affected_stays_df = materialize(
                new_minutes_df.select(STAY_ID).union(changed_stays_df).distinct(),
                "stays",
            )

            retained_members_df = self.store.read(
                COHORT_MEMBERS, affected_stays_df
            ).join(change.deleted, STAY_ID, "left_anti")
            history_df = self.store.read(self._minutes, affected_stays_df).unionByName(
                new_minutes_df
            )
            rebuilt_df = rebuild_stays(
                history_df, retained_members_df.unionByName(change.inserted), self.study
            )
            commit.write(self._dataset, rebuilt_df, clear=affected_stays_df)
            if batch.list_rejected:
                commit.write(REJECTED, batch.list_rejected())
        self.store.compact()
        return affected_stays_df


def merge_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Store the cohort as of `cutoff`, merge in all later stays and report the changes.

    Returns every stay in the cohort before or after the merge, with its `action`: `inserted`, `kept`
    or `deleted`.
    """
    stored_cohort = StoredCohort.at(
        spark, output_dir or create_scratch_folder(spark, "cohort"), study
    )
    patient_df = Records.read(spark, data_dir).patient
    is_before_cutoff = _loaded_before(cutoff)
    stored_cohort.merge(patient_df.where(is_before_cutoff))
    before_df = stored_cohort.read()
    stored_cohort.merge(patient_df.where(~is_before_cutoff))
    after_df = stored_cohort.read()

    action = when(col("was_stored"), "kept").otherwise("inserted")
    current_df = _flag_stays(after_df, before_df, "was_stored").select(
        *COHORT, action.alias("action")
    )
    deleted_df = before_df.join(
        after_df.select(STAY_ID), STAY_ID, "left_anti"
    ).withColumn("action", lit("deleted"))
    return current_df.unionByName(deleted_df)


def refresh_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Store the dataset as of `cutoff`, apply all later rows and report the changes.

    Returns the refreshed dataset with each stay's `action`: `inserted`, `replaced` or `untouched`.
    """
    stored_dataset = StoredDataset(
        spark, output_dir or create_scratch_folder(spark, "dataset"), study
    )
    records = Records.read(spark, data_dir)
    is_before_cutoff = _loaded_before(cutoff)
    stored_dataset.apply(records.where(is_before_cutoff))
    existing_stays_df = stored_dataset.read().select(STAY_ID).distinct()
    affected_stays_df = stored_dataset.apply(records.where(~is_before_cutoff))

    action = (
        when(col("was_stored").isNull(), "inserted")
        .when(col("affected"), "replaced")
        .otherwise("untouched")
    )
    refreshed_df = stored_dataset.read()
    flagged_df = _flag_stays(
        _flag_stays(refreshed_df, existing_stays_df, "was_stored"),
        affected_stays_df,
        "affected",
    )
    return flagged_df.select(*refreshed_df.columns, action.alias("action"))


def _commit(store: TableStore, study: Study) -> AbstractContextManager[Commit]:
    """Open a commit. `study` must match the store's original study to avoid mixing two sets of rules."""
    study_fingerprint = fingerprint(asdict(study))
    if store.last_label() not in (None, study_fingerprint):
        raise ValueError("this folder holds the tables of another study")
    return store.commit(study_fingerprint)


def _loaded_before(cutoff: datetime) -> Column:
    # Pass the cutoff as a string so the comparison is independent of the session time zone.
    return col(LOADED_AT) < lit(cutoff.isoformat()).cast("timestamp_ntz")


def _flag_stays(rows: DataFrame, stays: DataFrame, name: str) -> DataFrame:
    """Add a column that is true for rows matching `stays` and null otherwise. IDs in `stays` must be unique."""
    return hash_join(
        rows, stays.select(STAY_ID, lit(True).alias(name)), [STAY_ID], "left"
    )
