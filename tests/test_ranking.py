import random

import numpy as np
import pytest

from stayline.operators import ranking
from tests.records import make_dataframe, to_sorted_tuples


@pytest.fixture(autouse=True)
def many_ranges(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("count", [0, 3, 500])
def test_row_numbers_are_consecutive_across_partitions(spark, count):
    keys = random.Random(0).sample(range(-(10**12), 10**12), count)
    numbered_df = ranking.number_rows(
        make_dataframe(spark, {"key": "bigint"}, zip(keys)), ["key"], "number", start=7
    )
    assert to_sorted_tuples(numbered_df, "number", "key") == list(
        enumerate(sorted(keys), start=7)
    )


def test_quantiles_are_exact_for_groups_spanning_partitions(spark):
    rng = random.Random(0)
    group_sizes = {None: 900, 1: 1, 2: 10}
    values_by_group = {
        group: [rng.randrange(-150, 150) for _ in range(size)]
        for group, size in group_sizes.items()
    }
    rows = [
        (group, value)
        for group, values in values_by_group.items()
        for value in [*values, None]
    ]
    histogram_df = ranking.ranked_histogram(
        make_dataframe(spark, {"group": "int", "x": "int"}, rows), ["group"], "x"
    )
    summary_df = histogram_df.groupBy("group").agg(
        ranking.lower_quantile(50),
        ranking.lower_quantile(90),
        ranking.interpolated_quantile(0.25),
        ranking.mean_value(),
    )
    for (group, *actual), values in zip(
        to_sorted_tuples(summary_df), values_by_group.values(), strict=True
    ):
        lower_quantiles = np.percentile(values, [50, 90], method="inverted_cdf")
        assert actual == pytest.approx(
            [*lower_quantiles, np.percentile(values, 25), np.mean(values)]
        ), group
