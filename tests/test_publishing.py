"""Multi-table jobs publish atomically: if any write fails, the previous run remains current."""

import pytest

from stayline import OutputFolder
from stayline.plans.deliveries import extract_from_deliveries
from stayline.plans.series import bin_unlisted_items
from stayline.sources.outputs import RunWriter
from tests.records import make_hourly_heart_rates, stay, write_tables


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("input"),
        patient=[stay(1)],
        nursecharting=make_hourly_heart_rates(1, range(15)),
    )


@pytest.fixture
def output(spark):
    """An output folder containing a table from a previous run."""
    folder = OutputFolder(spark)
    folder.write_parquet("stay_series", spark.range(1))
    return folder


@pytest.mark.parametrize(
    ("job", "failing"),
    [
        (extract_from_deliveries, "all_stays"),
        (bin_unlisted_items, "wide_series"),
    ],
)
def test_tables_are_published_atomically(
    spark, input_dir, output, monkeypatch, job, failing
):
    previous_run = output.current()
    original_add = RunWriter.add

    def add_or_fail(writer, table):
        assert output.current() == previous_run
        if table == failing and writer.folder.startswith(output.root):
            raise InterruptedError
        return original_add(writer, table)

    monkeypatch.setattr(RunWriter, "add", add_or_fail)
    with pytest.raises(InterruptedError):
        job(spark, input_dir, output.root)
    assert output.current() == previous_run
