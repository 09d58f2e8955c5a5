import pytest

from stayline import StoredCohort, StoredDataset, Study
from stayline.plans import incremental
from stayline.schema import DIAGNOSIS, OFFSET, STAY_ID
from tests.records import (
    make_hourly_heart_rates,
    make_heart_rate_row,
    make_records,
    result,
    stay,
    table,
    to_sorted_tuples,
)


def test_merge_permanently_excludes_readmitted_patients_and_keeps_codes_stable(
    spark, tmp_path
):
    cohort = StoredCohort.at(spark, str(tmp_path))

    def merge_and_read(*rows):
        patients = [
            stay(i, uniquepid=person_id, apacheadmissiondx=diagnosis)
            for i, person_id, diagnosis in rows
        ]
        cohort.merge(table(spark, "patient", patients))
        return to_sorted_tuples(cohort.read(), STAY_ID, DIAGNOSIS)

    assert merge_and_read((1, "A", "Asthma"), (2, "B", "Burn")) == [(1, 0), (2, 1)]
    second_batch = [(3, "A", "Cough"), (5, "D", "Fall"), (4, "C", "Drowning")]
    assert merge_and_read(*second_batch) == [(2, 1), (4, 3), (5, 2)]
    assert merge_and_read(*second_batch, (6, "A", "Gout"), (7, "E", "Asthma")) == [
        (2, 1),
        (4, 3),
        (5, 2),
        (7, 0),
    ]
    dictionary_df = cohort.store.read(incremental.DIAGNOSIS_DICTIONARY)
    assert to_sorted_tuples(dictionary_df) == list(
        enumerate(["Asthma", "Burn", "Fall", "Drowning"])
    )
    with pytest.raises(ValueError, match="another study"):
        StoredCohort.at(spark, str(tmp_path), Study(min_age=16)).merge(
            table(spark, "patient", [])
        )


def test_load_rebuilds_only_affected_stays_and_is_safe_to_retry(
    spark, tmp_path, monkeypatch
):
    study = Study(items=("glucose", "Heart Rate"), min_bins=2, max_bins=3)
    dataset = StoredDataset(spark, str(tmp_path), study)
    initial_charting = [
        row
        for stay_id in range(1, 7)
        for row in make_hourly_heart_rates(stay_id, [0, 1])
    ]
    dataset.apply(
        make_records(
            spark, [stay(i) for i in range(1, 6)], nursecharting=initial_charting
        )
    )
    rows_before = to_sorted_tuples(dataset.read())
    assert len(rows_before) == 10

    # Stay 2 gets a glucose result, 3 exceeds max_bins, 4 drops below min_bins, 5 has a readmission, 6 is new.
    batch = make_records(
        spark,
        [stay(6), stay(7, uniquepid="person-5")],
        [result(2, 500, "glucose", 200)],
        [*make_hourly_heart_rates(3, [2, 3]), make_heart_rate_row(4, 60, "error")],
    )

    def simulate_interruption(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(incremental, "rebuild_stays", simulate_interruption)
        dataset.apply(batch)
    assert to_sorted_tuples(dataset.read()) == rows_before

    for affected_ids in [(2, 3, 4, 5, 6), (2, 3, 4)]:
        assert to_sorted_tuples(dataset.apply(batch)) == list(zip(affected_ids))
        rows = to_sorted_tuples(dataset.read(), STAY_ID, OFFSET, "glucose")
        assert rows == [
            (1, 0, 128),
            (1, 1, 128),
            (2, 0, 128),
            (2, 1, 200),
            (6, 0, 128),
            (6, 1, 128),
        ]
