"""Near-duplicate detection using MinHash sketches, LSH banding and exact verification.

1. Documents with identical shingle sets are deduplicated, keeping the lowest id.
2. The remaining sketches are split into bands. Sets that share a band are candidates.
3. Each set is compared exactly with the *hub* of each of its buckets: the member with the most band
   collisions. This resolves buckets of two and puts most of a large bucket into one cluster.
4. Members of larger buckets may still match across clusters. One edge is enough to merge two
   clusters, so with many candidates each set first tries a few *pivots*, the most typical members.
5. Remaining cross-cluster pairs are found by lossless prefix filtering on their rarest shingles,
   which avoids enumerating all pairs, and are then verified exactly too.
6. Clusters are merged into the connected components of the verified edges.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    first,
    least,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from clickflow.llm.arrays import lengths_to_offsets
from clickflow.llm.corpus import KEY, Corpus
from clickflow.llm.sketching import (
    band_keys,
    compute_shingle_sets,
    compute_similarity_sketches,
)
from clickflow.llm.stages import join_aggregate, run_stage, materialize_compacted
from clickflow.llm.tasks import Batches, map_batches
from clickflow.llm.texts import iter_chunks
from clickflow.operators.graphs import symmetrize_edges, connected_components
from clickflow.storage import materialize

_NODE_SCHEMA = "node struct<doc_id: long, version: long>"

# Pivots per shingle in each round. They are only an optimisation; the last step finds other edges.
_PIVOT_COUNTS = (16, 128, 1024)

# Run a pivot round only if it could save more than this many pairs per row read.
_MIN_SAVINGS_FACTOR = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their shingle sets have a Jaccard similarity of at least ``percent``.

    Banding misses a pair of similarity ``s`` with probability about
    ``(1 - s ** band_bins) ** bands``. By default that is 3 in a million at 80 percent similarity,
    and 7 in a billion at 85.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    band_bins: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_bins) < 1
        ):
            raise ValueError(f"not a usable similarity: {self}")

    def is_met(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap.cast("long") >= self.percent * (
            size + other_size - overlap
        )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the lowest id in the row's group, and ``kept`` is true if the row has that
    id. Other input columns are ignored. Null texts and texts without words have no shingles and
    never match. Rows with a null id never match either; they have a null ``component_id`` and are
    kept. Rows that share an id are each evaluated on their own text.
    """
    groups = _assign_groups(Corpus.of(docs), similarity)
    doc_id = col("node.doc_id")
    component_id = col("root.doc_id")
    is_kept = doc_id.eqNullSafe(component_id).alias("kept")
    return groups.select(
        doc_id, "n_shingles", component_id.alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the first row of each group with all its columns.

    Rows with the same id and text are reduced to one. Rows with a null id are always kept.
    """
    corpus = Corpus.of(docs)
    duplicates = (
        _assign_groups(corpus, similarity)
        .where(col("node") != col("root"))
        .select("node")
    )
    keyed = docs.select(
        struct(*corpus.key_columns).alias("node"), struct("*").alias("row")
    )
    if corpus.ids_repeat:
        has_id = col("node.doc_id").isNotNull()
        keyed = keyed.where(has_id).dropDuplicates(["node"]).union(keyed.where(~has_id))
    return join_aggregate(keyed, duplicates.distinct(), ["node"], "left_anti").select(
        "row.*"
    )


def _assign_groups(corpus: Corpus, similarity: SimilarityConfig) -> DataFrame:
    """Return ``node``, ``n_shingles`` and ``root`` per row. Nodes and roots are corpus keys."""

    def build_groups() -> DataFrame:
        sketches = materialize(_compute_sketches(corpus, similarity), "sketches")
        by_digest = sketches.where(col("digest").isNotNull()).groupBy("digest")
        sets = by_digest.agg(F.min("node").alias("node"), first("bands").alias("bands"))
        sets = materialize(sets, "sets")
        roots = _assign_class_roots(_cluster_candidates(corpus, sets, similarity))
        digest_roots = sets.join(roots, "node", "left").select(
            "digest", _root_or_node()
        )
        groups = join_aggregate(sketches, digest_roots, ["digest"], "left")
        return groups.select("node", "n_shingles", _root_or_node())

    return run_stage(corpus.spark, "near-duplicates", build_groups)


def _root_or_node() -> Column:
    return coalesce("root", "node").alias("root")


def _compute_sketches(corpus: Corpus, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, band keys and set ``digest`` (null if it cannot match)."""
    bands = similarity.bands
    bins = similarity.bands * similarity.band_bins

    def sketch_batches(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            shingles, sizes = compute_shingle_sets(
                chunk["text"], similarity.shingle_words
            )
            sets = np.split(shingles, lengths_to_offsets(sizes)[1:-1])
            keys = band_keys(
                compute_similarity_sketches(shingles, sizes, bins), bands
            ).ravel()
            yield pa.record_batch(
                {
                    "node": chunk["node"],
                    "n_shingles": sizes,
                    "digest": [
                        hashlib.sha256(members).digest()[:16] for members in sets
                    ],
                    "bands": pa.ListArray.from_arrays(
                        np.arange(len(sizes) + 1) * bands, keys
                    ),
                }
            )

    rows = corpus.rows.select(struct(*KEY).alias("node"), "text")
    schema = f"{_NODE_SCHEMA}, n_shingles long, digest binary, bands array<long>"
    is_matchable = col("node.doc_id").isNotNull() & (col("n_shingles") > 0)
    sketches = map_batches(rows, sketch_batches, schema)
    return sketches.withColumn("digest", when(is_matchable, col("digest")))


def _assign_class_roots(clusters: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its cluster."""
    roots = clusters.groupBy("class").agg(F.min("node").alias("root"))
    return join_aggregate(clusters, roots, ["class"]).select("node", "root")


def _cluster_candidates(
    corpus: Corpus, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign the same cluster id, ``class``, to all candidates connected by verified edges."""
    members = sets.select("node", explode("bands").alias("band"))
    shared_bands = members.groupBy("band").count().where(col("count") > 1)
    candidates = materialize_compacted(
        join_aggregate(members, shared_bands, ["band"])
        .groupBy("node")
        .agg(
            collect_list("band").alias("bands"),
            struct(F.sum("count").alias("met"), "node").alias("standing"),
            (F.max("count") > 2).alias("in_crowd"),
        ),
        "candidates",
    )
    shingles = materialize_compacted(
        _compute_candidate_shingles(corpus, candidates, similarity), "shingles"
    )

    candidate_bands = candidates.select(
        "node", "standing", explode("bands").alias("band")
    )
    hubs = candidate_bands.groupBy("band").agg(F.max("standing").alias("hub"))
    hub_pairs = (
        join_aggregate(candidate_bands, hubs, ["band"]).select("node", "hub").distinct()
    )
    hub_pairs = hub_pairs.withColumn("neighbour", col("hub.node")).where(
        "node != neighbour"
    )
    hub_edges = materialize_compacted(
        _confirmed(hub_pairs, shingles, similarity), "hub-links"
    )

    self_edges = candidates.select("node", col("standing").alias("hub"))
    hubs_by_node = hub_edges.select("node", "hub").union(self_edges).groupBy("node")
    clusters = materialize(
        hubs_by_node.agg(F.max("hub")["node"].alias("class")), "classes"
    )
    large_bucket_sets = shingles.where("in_crowd").join(clusters, "node")
    prefixes = materialize_compacted(
        _compute_prefixes(large_bucket_sets, similarity), "prefixes"
    )

    def build_edges(pairs: DataFrame) -> DataFrame:
        return hub_edges.select("node", "neighbour").union(
            _confirmed(pairs, shingles, similarity)
        )

    compared = []
    for count in _PIVOT_COUNTS:
        if not _should_use_pivots(prefixes, count):
            break
        pairs = _exclude_compared_pairs(
            _generate_pivot_pairs(prefixes, count, similarity), compared
        )
        compared.append(materialize_compacted(pairs, "scouted"))
        clusters = _merge_classes(clusters, build_edges(compared[-1]))
        prefixes = materialize_compacted(
            prefixes.drop("class").join(clusters, "node"), "prefixes"
        )
    remaining = _exclude_compared_pairs(
        _generate_cross_class_pairs(prefixes, similarity), compared
    )
    return _merge_classes(clusters, build_edges(remaining))


def _exclude_compared_pairs(pairs: DataFrame, compared: list[DataFrame]) -> DataFrame:
    for previous_pairs in compared:
        pairs = pairs.join(
            symmetrize_edges(previous_pairs), ["node", "neighbour"], "left_anti"
        )
    return pairs


def _merge_classes(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the clusters connected by ``edges`` and return each node's new ``class``."""
    edges = edges.join(clusters, "node").join(
        clusters.toDF("neighbour", "its_class"), "neighbour"
    )
    cross_edges = edges.where("class != its_class").select("class", "its_class")
    components = connected_components(cross_edges.toDF("node", "neighbour")).toDF(
        "class", "component"
    )
    members = clusters.join(components, "class", "left")
    merged = members.select("node", coalesce("component", "class").alias("class"))
    return materialize(merged, "classes")


def _compute_candidate_shingles(
    corpus: Corpus, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute each candidate's shingle set. Storing all sets would exceed the corpus size."""

    def shingle_batches(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            shingles, sizes = compute_shingle_sets(
                chunk["text"], similarity.shingle_words
            )
            sets = pa.ListArray.from_arrays(
                lengths_to_offsets(sizes), shingles.view(np.int64)
            )
            yield chunk.drop_columns("text").append_column("shingles", sets)

    # Candidates grow with the corpus, so always use a sort-merge join instead of a broadcast.
    candidate_keys = candidates.select("node.*", "in_crowd").hint("merge")
    texts = corpus.documents.join(candidate_keys, list(KEY))
    rows = texts.select(struct(*KEY).alias("node"), "in_crowd", "text")
    return map_batches(
        rows, shingle_batches, f"{_NODE_SCHEMA}, in_crowd boolean, shingles array<long>"
    )


def _confirmed(
    pairs: DataFrame, shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (``node``, ``neighbour``) pairs whose exact similarity meets the threshold."""
    neighbours = shingles.select(
        col("node").alias("neighbour"), col("shingles").alias("theirs")
    )
    overlap = F.size(array_intersect("shingles", "theirs"))
    sizes = (F.size(name).cast("long") for name in ("shingles", "theirs"))
    joined = pairs.join(shingles, "node").join(neighbours, "neighbour")
    return joined.where(similarity.is_met(overlap, *sizes)).select(*pairs.columns)


def _compute_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each set's prefix: its rarest shingles, of which two similar sets must share one.

    With shingles ordered from rare to common, the overlap of two sets is bounded by either set's
    suffix length, ``rest``, at their first shared shingle (Xiao et al., "Efficient Similarity Joins
    for Near Duplicate Detection", 2008). The smaller set of a pair needs a suffix long enough to
    match a set of its own size; such shingles are flagged ``as_smaller``.
    """
    size, suffix_length = col("size"), col("rest")
    elements = sets.select(
        "node",
        "class",
        F.size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shared_shingles = elements.groupBy("shingle").count().where(col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    ranked = join_aggregate(elements, shared_shingles, ["shingle"])
    ranked = ranked.withColumn("rest", row_number().over(frequency_window)).drop(
        "count"
    )
    prefixes = ranked.where(similarity.is_met(suffix_length, size, suffix_length))
    return prefixes.withColumn(
        "as_smaller", similarity.is_met(suffix_length, size, size)
    )


def _select_index_prefixes(prefixes: DataFrame) -> DataFrame:
    """Select the shingles that index each set as the smaller side of a pair."""
    aliased_cols = (
        col(name).alias(f"its_{name}") for name in ("node", "class", "size", "rest")
    )
    return prefixes.where("as_smaller").select("shingle", *aliased_cols)


def _is_candidate_pair(similarity: SimilarityConfig) -> Column:
    max_overlap = least("rest", "its_rest")
    can_meet_threshold = similarity.is_met(max_overlap, col("size"), col("its_size"))
    return expr("class != its_class") & can_meet_threshold


def _should_use_pivots(prefixes: DataFrame, count: int) -> bool:
    """Check whether shingles indexing over ``2 * count`` sets yield many cross-cluster pairs."""
    by_cluster = prefixes.groupBy("shingle", "class").agg(
        F.count("*").cast("double").alias("sets"),
        count_if("as_smaller").alias("partners"),
    )
    num_pairs = F.sum("sets") * F.sum("partners") - F.sum(col("sets") * col("partners"))
    by_shingle = by_cluster.groupBy("shingle").agg(
        F.sum("sets").alias("sets"),
        when(F.sum("partners") > 2 * count, num_pairs).alias("across"),
    )
    return bool(
        by_shingle.select(
            F.sum("across") > _MIN_SAVINGS_FACTOR * F.sum("sets")
        ).first()[0]
    )


def _generate_pivot_pairs(
    prefixes: DataFrame, count: int, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each set with up to ``count`` pivots per shingle.

    A shingle's indexed sets are salted into ``count`` groups to spread hot shingles across tasks.
    Each group's pivot is the set with the smallest fraction of rarer shingles.
    """
    salt = pmod(xxhash64("its_node"), count)
    suffix_ratio = col("its_rest") / col("its_size")
    best = F.max(struct(suffix_ratio, "its_node", "its_class", "its_size", "its_rest"))
    salted_groups = _select_index_prefixes(prefixes).groupBy("shingle", salt)
    pivots = salted_groups.agg(best.alias("scout")).select("shingle", "scout.*")
    pairs = join_aggregate(prefixes, pivots, ["shingle"]).where(
        _is_candidate_pair(similarity)
    )
    return pairs.select("node", col("its_node").alias("neighbour")).distinct()


def _generate_cross_class_pairs(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate cross-cluster candidate pairs, including all that meet the similarity threshold.

    Sets are joined to clusters first and only then to their members, which avoids a quadratic
    self-join within a large cluster of duplicates.
    """
    index = _select_index_prefixes(prefixes)
    is_candidate = _is_candidate_pair(similarity)
    group_keys = ["shingle", "its_class", "its_size"]
    cluster_index = index.groupBy(*group_keys).agg(F.max("its_rest").alias("its_rest"))
    is_larger = expr("size > its_size OR size = its_size AND class > its_class")
    matches = join_aggregate(prefixes, cluster_index, ["shingle"]).where(
        is_larger & is_candidate
    )
    pairs = matches.drop("its_rest").join(index, group_keys).where(is_candidate)
    return pairs.select("node", col("its_node").alias("neighbour")).distinct()
