"""An extraction that checkpoints each stage so it can resume after a restart."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from stayline.plans.cohort import ALL_STAYS
from stayline.plans.extraction import ALL_DATA
from stayline.plans.stages import Extraction, dataset_from_events
from stayline.schema import (
    COHORT,
    EVENTS,
    OFFSET,
    STAY_ID,
    Columns,
    dataset_columns,
    to_ddl,
)
from stayline.session import run_concurrently
from stayline.sources import filesystem
from stayline.sources.outputs import OutputFolder, csv_reader, csv_writer
from stayline.sources.scratch import scratch_scope
from stayline.sources.tables import (
    RAW_TABLES,
    REJECTED_COLUMNS,
    REJECTED_LINES,
    RawTable,
    Records,
)
from stayline.sources.versions import VersionedFolder, fingerprint
from stayline.study import DEFAULT_STUDY, Study

log = logging.getLogger(__name__)

LAB_EVENTS = "lab_events"
NURSE_EVENTS = "nurse_events"
SERIES = "series"
STAGES = (ALL_STAYS, LAB_EVENTS, NURSE_EVENTS, SERIES, ALL_DATA)
_CSV_STAGES = (ALL_STAYS, ALL_DATA)


class _StageResult(NamedTuple):
    """A stage's checkpointed rows, their path, and the fingerprint of all their dependencies."""

    rows: DataFrame
    path: str
    fingerprint: str


class ResumableExtraction:
    """Runs the `STAGES` and checkpoints them in an output folder, skipping completed stages.

    A completed stage is labeled with a fingerprint of the input files and parameters it depends on,
    and is reused only if that fingerprint matches. For example, changing the age range rebuilds the
    cohort and downstream stages, but not the cleaned events. Unlabeled output is never read.

    Checkpoints are stored under `stages/`. Once all stages complete, `all_stays` and `all_data` are published
    together. For CSV input, `rejected_lines` (lines with extra fields) is published with them.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        study: Study = DEFAULT_STUDY,
        input_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.input_dir = input_dir
        self.input_format = input_format
        self.output = OutputFolder(spark, output_dir)
        self.study = study

    @scratch_scope()
    def run(self) -> DataFrame:
        """Run any remaining stages and return `all_data`, read back from storage."""
        records = Records.read(self.spark, self.input_dir, self.input_format)
        input_digests = [self._listing(table) for table in RAW_TABLES]
        cohort_stage, lab_stage, nurse_stage = input_stages = self._input_stages(
            records, input_digests
        )

        def build_series() -> DataFrame:
            return dataset_from_events(
                cohort_stage.rows,
                nurse_stage.rows.unionByName(lab_stage.rows),
                self.study,
            ).rows

        columns = dataset_columns(self.study.variables)
        dependencies = [
            asdict(self.study),
            *(stage.fingerprint for stage in input_stages),
        ]
        series_stage = self._stage(SERIES, columns, dependencies, build_series)
        sort_series = partial(series_stage.rows.orderBy, STAY_ID, OFFSET)
        all_data_stage = self._stage(
            ALL_DATA, columns, [series_stage.fingerprint], sort_series
        )

        output_paths = {ALL_STAYS: cohort_stage.path, ALL_DATA: all_data_stage.path}
        if records.list_rejected:
            rejected_lines_stage = self._stage(
                REJECTED_LINES, REJECTED_COLUMNS, input_digests, records.list_rejected
            )
            output_paths[REJECTED_LINES] = rejected_lines_stage.path
        if self.output.current().paths != output_paths:
            with self.output.new_run() as tables:
                tables.paths.update(output_paths)
        return all_data_stage.rows

    def store(self, stage: str, df: DataFrame, path: str) -> None:
        """Write one stage's output. The stage is marked complete only if this call succeeds."""
        writer = csv_writer(df) if stage in _CSV_STAGES else df.write.format("parquet")
        writer.save(path)

    def _input_stages(
        self, records: Records, input_digests: list
    ) -> list[_StageResult]:
        """Run the independent cohort, lab event and nurse event stages concurrently."""
        study = self.study
        extraction = Extraction(records, study)
        patient_digest, lab_digest, charting_digest = input_digests
        age_range = [study.min_age, study.max_age]
        charting_params = [study.charting_labels, study.charting_names]
        return run_concurrently(
            self.spark,
            partial(
                self._stage,
                ALL_STAYS,
                COHORT,
                [patient_digest, age_range],
                lambda: extraction.cohort,
            ),
            partial(
                self._stage,
                LAB_EVENTS,
                EVENTS,
                [lab_digest, study.lab_names],
                lambda: extraction.lab_events,
            ),
            partial(
                self._stage,
                NURSE_EVENTS,
                EVENTS,
                [charting_digest, charting_params],
                lambda: extraction.nurse_events,
            ),
        )

    def _stage(
        self, stage: str, columns: Columns, dependencies: list, build: Callable
    ) -> _StageResult:
        """Build and checkpoint a stage, or reuse its latest version if the dependency fingerprint matches."""
        label = fingerprint(dependencies)
        versions = VersionedFolder(self.spark, f"{self.output.root}/stages/{stage}")
        version = versions.latest()
        if version and version.label == label:
            log.info("stage %s is already finished", stage)
        else:
            log.info("running stage %s", stage)
            with versions.new_version(label) as version:
                self.store(stage, build(), version.path)
        if stage in _CSV_STAGES:
            return _StageResult(
                csv_reader(self.spark, columns).load(version.path), version.path, label
            )
        return _StageResult(
            self.spark.read.schema(to_ddl(columns)).parquet(version.path),
            version.path,
            label,
        )

    def _listing(self, table: RawTable) -> list:
        """Return a digest of the paths, sizes and modification times of a table's files."""
        path = table.path(self.input_dir, self.input_format)
        filesystem.require_input(self.spark, path)
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
        digest = bit_xor(xxhash64("path", "length", "modificationTime"))
        return list(files_df.agg(count("*"), F.sum("length"), digest).first())
