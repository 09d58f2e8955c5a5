from collections import Counter
from itertools import accumulate

import pytest

from stayline.llm import frames
from stayline.llm.mixing import DataMixture
from tests.llm.corpus import (
    assert_clashing_columns_intact,
    get_physical_plan,
    split,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, source string"
DOCUMENTS_BY_SOURCE = {"B": 20, "a": 900, "z": 300, "é": 60, None: 400}


@pytest.fixture(scope="module")
def rows():
    sources = [
        source for source, count in DOCUMENTS_BY_SOURCE.items() for _ in range(count)
    ]
    return [(i, "w " * (1 + i % 9), source) for i, source in enumerate(sources)]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return DataMixture(
        with_clashing_columns(spark.createDataFrame(rows, SCHEMA)),
        (5, 2, 1),
        1.5,
        max_epochs=2,
    )


def compute_capped_targets(sizes, weights, budget):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (budget - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_excess_budget_is_redistributed_to_uncapped_sources(mix, rows):
    report = sorted(mix.report().collect())
    sizes, sampled_sizes = Counter(), Counter()
    for (_, text, source), row in zip(rows, report, strict=True):
        assert row.size == len(split(text)) and row.taken in (0, row.size, 2 * row.size)
        sizes[source] += row.size
        sampled_sizes[source] += row.taken
    targets = compute_capped_targets(
        sizes, dict(zip(DOCUMENTS_BY_SOURCE, (5, 2, 1, 5, 2))), 1.5 * sizes.total()
    )
    for (_, _, source), row in zip(rows, report):
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
    assert sampled_sizes == pytest.approx(targets, abs=9)
    assert sampled_sizes.total() == pytest.approx(1.5 * sizes.total(), abs=4.5)


def test_sources_are_interleaved_proportionally(mix):
    mixed_df = mix.documents()
    mixed_rows = mixed_df.collect()
    sizes = [len(split(row.text)) for row in mixed_rows]
    assert [row.position for row in mixed_rows] == list(
        accumulate(sizes[:-1], initial=0)
    )
    for source in DOCUMENTS_BY_SOURCE:
        cumulative = list(
            accumulate(
                size * (row.source == source) for row, size in zip(mixed_rows, sizes)
            )
        )
        assert all(
            abs(words - row.position * cumulative[-1] / sum(sizes)) < 25
            for row, words in zip(mixed_rows, cumulative)
        )
        epochs = [row.epoch for row in mixed_rows if row.source == source]
        assert epochs == sorted(epochs)
    assert_clashing_columns_intact(mixed_df)


def test_report_is_independent_of_partitioning_and_uses_no_python_udfs(
    spark, configure, monkeypatch, mix
):
    expected = sorted(mix.report().collect())
    plans = []
    write = frames.write_and_read
    configure({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(
        frames,
        "write_and_read",
        lambda rows, path: plans.append(get_physical_plan(rows)) or write(rows, path),
    )
    rerun = DataMixture(mix.docs.repartition(5), (5, 2, 1), 1.5, max_epochs=2).report()
    assert sorted(rerun.collect()) == expected
    assert not any(
        marker in plan
        for plan in [*plans, get_physical_plan(rerun)]
        for marker in ("Python", "Arrow", "Pandas")
    )


def test_weights_by_source_name_with_edge_case_rows(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (1, "c", "x"),
        (None, "d " * 50_000, None),
        (2, None, "x"),
        (3, "e", "y"),
    ]
    report = DataMixture(
        spark.createDataFrame(rows, SCHEMA),
        {"x": 1, None: 0.5},
        budget_share=9,
        max_epochs=3,
    ).report()
    actual = Counter((row.doc_id, row.taken) for row in report.collect())
    assert actual == Counter([(1, 6), (1, 3), (None, 150_000), (2, 0), (3, 0)])


def test_empty_table(spark):
    mix = DataMixture(spark.createDataFrame([], SCHEMA), (1,))
    assert mix.report().collect() == mix.documents().collect() == []
