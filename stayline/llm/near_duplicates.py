"""Near-duplicate detection by weighted MinHash over TF-IDF shingles.

1. Weighting. Each shingle is weighted by its term frequency times its inverse document frequency.
   Texts that share too little weight with the rest of the corpus cannot have a match and are pruned.
2. LSH banding. Consistent weighted samples of the remaining texts form bands; equal bands share a bucket.
3. Verification. Each bucket picks its most typical text as pivot, and buckets with the same pivot form
   a candidate group. Each group is split into blocks of bounded size, in which pairs are verified by
   exact weighted Jaccard similarity. Texts still not connected to the pivot are then compared against
   every block. A large group of near duplicates thus costs one comparison per text, and no candidate
   edge is lost. Pairs where both texts have too much unique content to match, such as filled-in forms,
   need not be compared.
4. Clustering. Clusters are the connected components of the verified edges.

Texts and shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from stayline.llm.arrays import flatten
from stayline.llm.components import connected_components
from stayline.llm.frames import (
    salted_left_join,
    row_key,
    stored,
    materialize_result,
    unique_column_name,
    with_group_aggregates,
)
from stayline.llm.shingles import find_shared_shingles, shingle_count
from stayline.llm.weighted_minhash import TOLERANCE, band_keys, label_verified_clusters

# Per-text overhead, in shingles, used when sizing blocks. It bounds the number of short texts in a block.
_TEXT_OVERHEAD = 100
# The pivot comparison replicates only the pivot, so that pass splits each block into this many sub-blocks.
_PIECES = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Words are runs of letters and digits, with A to Z lower-cased. A shingle found in `df` of the `n`
    distinct texts has inverse document frequency `1 + log(n / df) / log(n)`, which lies between
    1 and 2 at any corpus size. Without the floor, the body of a heavily duplicated text would have no
    weight, and its copies would be distinguished by their edits.

    Attributes:
        threshold: The minimum weighted Jaccard similarity for two texts to be near duplicates.
        bands, band_size: LSH parameters. The defaults miss a pair at the threshold at most 4 times in 10,000.
        block_shingles: The approximate number of shingles per block of texts. A task holds two blocks.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    band_size: int = 5
    block_shingles: int = 200_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "the threshold must lie above 0 and at most at 1, and all sizes must be positive"
            )


def find_duplicate_clusters(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id, its cluster's `class_id` and `class_size`, and a `keep` flag.

    A cluster contains documents that are transitively connected as exact or near duplicates. Its
    smallest id is the `class_id`, and that document is kept. A text shorter than a shingle counts as
    one shingle. A text with no words matches only identical texts, and null is treated as empty.

    Rows are deduplicated on id and text. Null ids sort last, and ties between different texts with
    the same id are broken by hash. Other columns are ignored.
    """
    clusters = _materialize_clusters(docs, config, id_column, text_column)
    return clusters.select(col("id").alias(id_column), "class_id", "class_size", "keep")


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per cluster (see `find_duplicate_clusters`), with all its columns unchanged."""
    join_key = unique_column_name(docs, "row")
    keys_to_keep = (
        _materialize_clusters(docs, config, id_column, text_column)
        .where("keep")
        .select(col("row").alias(join_key))
    )
    keyed_docs = docs.withColumn(join_key, row_key(id_column, text_column))
    return (
        keyed_docs.dropDuplicates([join_key])
        .join(keys_to_keep, join_key)
        .drop(join_key)
    )


def _materialize_clusters(
    docs: DataFrame, config: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    keyed_docs = docs.select(
        col(id_column).alias("id"),
        row_key(id_column, text_column).alias("row"),
        col(text_column).alias("text"),
        xxhash64(coalesce(text_column, lit(""))).alias("text_key"),
    )
    return materialize_result(
        docs.sparkSession, "classes", lambda: _build_clusters(keyed_docs, config)
    )


def _build_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    size = shingle_count(col("text"), config.shingle_words).alias("size")
    doc_sizes = stored(docs.select("id", "row", "text_key", size).distinct(), "sizes")
    vectors = materialize_result(
        docs.sparkSession,
        "vectors",
        lambda: _build_shingle_vectors(docs, doc_sizes, config),
    )
    components = connected_components(
        _find_duplicate_edges(vectors, config)
    ).withColumnRenamed("node", "text_key")
    doc_components = salted_left_join(
        doc_sizes, components, ["text_key"], spread_by=["row"]
    )
    clusters = with_group_aggregates(
        stored(
            doc_components.select(
                "id", "row", coalesce("component", "text_key").alias("component")
            ),
            "placed",
        ),
        ["component"],
        ["row"],
        F.min(struct(col("id").isNull().alias("unnamed"), "id", "row")).alias("first"),
        count("*").alias("class_size"),
    )
    keep = (col("row") == col("first.row")).alias("keep")
    return clusters.select(
        "id", "row", col("first.id").alias("class_id"), "class_size", keep
    )


def _build_shingle_vectors(
    docs: DataFrame, doc_sizes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the shared shingles, weights and LSH bands of each distinct text that could have a near duplicate.

    A shingle unique to one text contributes only to that text's `mass` (total weight). Excluding it
    from sampling can only make two texts more likely to share a band.

    A text is `close` if it would match a hypothetical text with the same shared shingles and equally many
    unique ones. The overlap of two texts is at most the mean of their shared weights, so every edge has
    at least one `close` endpoint.
    """
    n_texts, total_shingles = doc_sizes.agg(
        count_distinct("text_key"), F.sum("size")
    ).first()
    bands = config.bands
    band_size = config.band_size
    min_similarity = config.threshold - TOLERANCE

    def idf(doc_freq: Column) -> Column:
        return 2 - log(doc_freq) / math.log(max(n_texts, 2))

    @arrow_udf("array<long>")
    def compute_band_keys(shingles: pa.Array, weights: pa.Array) -> pa.Array:
        (keys, offsets), (values, _) = flatten(shingles), flatten(weights)
        vectors = (
            (keys[start:end].view(np.uint64), values[start:end])
            for start, end in pairwise(offsets)
        )
        return pa.array(
            [band_keys(*vector, bands, band_size) for vector in vectors],
            pa.list_(pa.int64()),
        )

    return (
        find_shared_shingles(
            docs.select("text_key", "text"), config.shingle_words, total_shingles or 0
        )
        .repartition("text_key")
        .withColumn("weight", col("tf") * idf(col("df")))
        .groupBy("text_key")
        .agg(
            collect_list("shingle").alias("shingles"),
            collect_list("weight").alias("weights"),
            F.sum("weight").alias("shared_mass"),
            F.sum("tf").alias("shared_size"),
        )
        .join(
            doc_sizes.groupBy("text_key").agg(F.max("size").alias("size")), "text_key"
        )
        .withColumn(
            "mass",
            col("shared_mass") + (col("size") - col("shared_size")) * idf(lit(1)),
        )
        .where(col("shared_mass") >= min_similarity * col("mass"))
        .select(
            "text_key",
            "shingles",
            "weights",
            "mass",
            compute_band_keys("shingles", "weights").alias("bands"),
            F.round(col("mass") / col("size"), 6).alias("rarity"),
            (F.size("shingles") + _TEXT_OVERHEAD).alias("load"),
            (
                col("shared_mass")
                >= min_similarity * (2 * col("mass") - col("shared_mass"))
            ).alias("close"),
        )
    )


def _find_duplicate_edges(vectors: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return edges that give the same connected components as verifying every pair in each bucket."""
    members = with_group_aggregates(
        vectors.select(
            "text_key", "rarity", "load", "close", explode("bands").alias("bucket")
        ),
        ["bucket"],
        ["text_key"],
        F.min(when(col("close"), struct("rarity", "text_key")))["text_key"].alias(
            "pivot"
        ),
        count("*").alias("texts"),
        having=(col("texts") > 1) & col("pivot").isNotNull(),
    )
    members = stored(
        members.select("pivot", "text_key", "load", "close").distinct(), "members"
    )
    n_blocks = _blocks_needed(lit(True), config.block_shingles / _PIECES).alias(
        "blocks"
    )

    is_pivot = col("text_key") == col("pivot")
    tile_assignments = (
        with_group_aggregates(members, ["pivot"], ["text_key"], n_blocks)
        .withColumn(
            "block",
            explode(
                when(is_pivot, _numbers("blocks")).otherwise(array(_own("blocks")))
            ),
        )
        .withColumns({"visit": lit(0), "attached": is_pivot, "probing": lit(True)})
    )
    edges = stored(_verify_tiles(tile_assignments, vectors, config.threshold), "links")

    split_groups = edges.where(col("blocks") > 1).withColumn(
        "attached", col("root") == col("pivot")
    )
    if not split_groups.where(~col("attached")).isEmpty():
        edges = edges.union(
            _verify_tiles(
                _assign_tiles(split_groups, config.block_shingles),
                vectors,
                config.threshold,
            )
        )
    return edges.select("text_key", "root")


def _assign_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each candidate group's texts to tiles, one per pair of probe block and candidate block.

    Probes are the texts not yet connected to the pivot. `close` probes are compared with every text in
    the group, and other probes only with `close` texts.
    """
    is_probe = ~col("attached") & (col("close") == col("close_visitors"))
    is_candidate = col("close") | col("close_visitors")
    with_block_counts = with_group_aggregates(
        members.select("pivot", "text_key", "load", "close", "attached")
        .withColumn("close_visitors", explode(lit([True, False])))
        .where(is_probe | is_candidate),
        ["pivot", "close_visitors"],
        ["text_key"],
        _blocks_needed(is_candidate, block_shingles).alias("blocks"),
        _blocks_needed(is_probe, block_shingles).alias("visits"),
        having=col("visits") > 0,
    )
    candidates = with_block_counts.where(is_candidate).withColumns(
        {
            "block": _own("blocks"),
            "visit": explode(_numbers("visits")),
            "probing": lit(False),
        }
    )
    probes = with_block_counts.where(is_probe).withColumns(
        {
            "block": explode(_numbers("blocks")),
            "visit": _own("visits"),
            "probing": lit(True),
        }
    )
    return candidates.unionByName(probes).withColumn(
        "visit", 2 * col("visit") + col("close_visitors").cast("int")
    )


def _blocks_needed(condition: Column, block_load: float) -> Column:
    """Build an aggregate for the number of blocks the texts matching `condition` need, at most one per text."""
    return least(
        ceil(F.sum(when(condition, col("load"))) / block_load), count_if(condition)
    ).cast("int")


def _own(count_column: str) -> Column:
    return pmod("text_key", count_column).cast("int")


def _numbers(count_column: str) -> Column:
    return sequence(lit(0), col(count_column) - 1)


def _verify_tiles(
    tile_assignments: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Verify the candidate pairs in each tile and label every text with the `root` of its tile-local cluster.

    The root is the pivot if the text is connected to it.
    """
    passthrough_columns = ["pivot", "block", "blocks", "load", "close", "text_key"]

    def verify(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("attached", "descending"), ("text_key", "ascending")])
        _, first_indices, labels = np.unique(
            label_verified_clusters(tile, threshold),
            return_index=True,
            return_inverse=True,
        )
        root_keys = np.where(
            tile["attached"].to_numpy(),
            tile["pivot"].to_numpy(),
            tile["text_key"].to_numpy(),
        )
        return tile.select(passthrough_columns).append_column(
            "root", pa.array(root_keys[first_indices][labels])
        )

    return (
        tile_assignments.select(*passthrough_columns, "visit", "attached", "probing")
        .join(vectors.drop("rarity", "load", "close"), "text_key")
        .groupBy("pivot", "block", "visit")
        .applyInArrow(
            verify,
            "pivot long, block int, blocks int, load int, close boolean, text_key long, root long",
        )
    )
