import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from stayline.llm import arrays, frames, spans
from stayline.llm.components import connected_components
from tests.llm.corpus import documents, get_physical_plan, split

NO_AQE_OR_BROADCAST_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@settings(deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(["a", "é", "\0", "b" * 23, " ", "\n"])).map("".join)
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = arrays.split_words(pa.array(texts, pa.string()), arrays.WHITESPACE_TO_SPACE)
    expected = [word for text in texts for word in split(text)]
    hashes = arrays.hash_words(words).tolist()
    assert np.diff(words.first).tolist() == [len(split(text)) for text in texts]
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_group_aggregates_spread_skewed_key_across_partitions(spark, configure):
    configure(NO_AQE_OR_BROADCAST_SETTINGS)
    df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    counts_df = frames.with_group_aggregates(df, ["key"], ["id"], count("*").alias("n"))
    partition_stats = (
        counts_df.groupBy(spark_partition_id()).agg(count("*"), F.max("n")).collect()
    )
    assert sum(row[1] for row in partition_stats) == 30_000
    assert max(row[1] for row in partition_stats) < 6_000
    assert {row[2] for row in partition_stats} == {10_000}


def test_deduplication_reuses_join_partitioning_on_row_key(spark, configure):
    configure(NO_AQE_OR_BROADCAST_SETTINGS)
    docs = documents(spark, ["a", "b"]).withColumn(
        "row", frames.row_key("doc_id", "text")
    )
    deduplicated_df = docs.join(
        frames.stored(docs.select("row"), "test"), "row"
    ).dropDuplicates(["row"])
    assert get_physical_plan(deduplicated_df).count("Exchange") == 2


def test_prefix_sums_carry_across_range_partitions(spark, configure):
    configure(NO_AQE_OR_BROADCAST_SETTINGS)
    df = spark.range(900).withColumn("key", when(col("id") % 9 == 0, "rare"))
    sums_df = frames.with_prefix_sums(
        frames.range_partition(df, "key", "id"), ["key"], ["id"], before=col("id")
    )
    expected = {}
    for group in (range(0, 900, 9), [i for i in range(900) if i % 9]):
        expected |= dict(zip(group, accumulate(group, initial=0)))
    assert dict(sums_df.select("id", "before").collect()) == expected


def test_merges_extracts_and_cuts_spans_by_byte_offset(spark):
    rows = [("aé cd ef", [(7, 9), (0, 3), (1, 3), (3, 4)]), ("same", []), (None, [])]
    df = spark.createDataFrame(rows, f"text string, spans {spans.SPANS}")
    text = col("text")
    merged = spans.merge_spans(col("spans"))
    result = df.select(
        merged, spans.extract_spans(text, merged), spans.cut_spans(text, merged)
    ).collect()
    assert result == [
        ([(0, 4), (7, 9)], ["aé ", "ef"], "cd "),
        ([], [], "same"),
        ([], [], None),
    ]


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 200)),
        (300, 300),
    ]
    components = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(components) == [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in range(101, 201)),
    ]
