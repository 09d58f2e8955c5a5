import pyarrow.parquet as pq
import pytest

from stayline import ResumableExtraction, Study
from stayline.plans.resumable import SERIES, STAGES
from stayline.sql_statements import build_statement
from tests.comparison import assert_same_rows, run_sql
from tests.records import generate_edge_case_records, write_tables


class StageStoreSpy(ResumableExtraction):
    """Records which stages are stored and optionally fails after a partial write of the `dies_in` stage."""

    def __init__(self, *args, dies_in=None):
        super().__init__(*args)
        self.dies_in, self.stored = dies_in, set()

    def store(self, stage, df, path):
        self.stored.add(stage)
        super().store(stage, df.limit(5) if stage == self.dies_in else df, path)
        if stage == self.dies_in:
            raise InterruptedError


def test_resume_runs_only_incomplete_or_stale_stages(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", **generate_edge_case_records(4, range(12))
    )
    extraction_args = (spark, input_dir, f"{tmp_path}/out")
    expected = run_sql(build_statement("hourly_dataset"), input_dir)

    for failing_stage, expected_stages in [
        (SERIES, STAGES[:4]),
        ("all_data", STAGES[3:]),
    ]:
        interrupted_run = StageStoreSpy(*extraction_args, dies_in=failing_stage)
        with pytest.raises(InterruptedError):
            interrupted_run.run()
        assert interrupted_run.stored == set(expected_stages)
    for pending_stages in [{"all_data"}, set()]:
        resumed_run = StageStoreSpy(*extraction_args)
        assert_same_rows(resumed_run.run(), expected)
        assert resumed_run.stored == pending_stages

    lab_path = f"{input_dir}/lab.parquet"
    pq.write_table(pq.read_table(lab_path).slice(10), lab_path)
    updated_run = StageStoreSpy(*extraction_args, Study(min_age=16))
    updated_run.run()
    assert updated_run.stored == set(STAGES) - {"nurse_events"}
