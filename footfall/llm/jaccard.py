"""Exact Jaccard similarity join on word shingles, using prefix filtering with multiple global orderings.

When all sets are sorted by the same global ordering, any two sets that meet the similarity threshold share a
shingle in their prefixes. This holds for any ordering, so a candidate pair must pass the filter under several
before it is verified (Rong et al., "Efficient and Scalable Processing of String Similarity Join", 2013).

1. Identical sets are deduplicated and identified by their smallest doc_id, so exact duplicates are never paired.
2. Hash ordering needs no frequency counts and prefilters the whole corpus: a set cannot match if its prefix has
   more shingles unique to it than a matching set may be missing. This eliminates most documents.
3. The remaining orderings put rare shingles first, each breaking ties with a different hash. The first builds
   the buckets that generate candidate pairs, and the others filter those pairs.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit fingerprints.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.batches import (
    batch_udf,
    sizes_to_offsets,
    splitmix64,
    split_words,
    run_start_mask,
    hash_word_ngrams,
)
from footfall.llm.corpus import read_corpus
from footfall.llm.expressions import sanitize_text
from footfall.operators.components import connected_components
from footfall.operators.lookup import MAX_BROADCAST_ROWS, broadcast_if_small
from footfall.scratch import materialize, materialized
from footfall.session import enable_shuffle_cleanup

# Hash-ordered prefixes use one cutoff hash for all sets, making them about this multiple of the required length.
_PREFILTER_FACTOR = 1.5
# Shingles are ranked by log frequency in this base, which leaves ties for each ordering to break differently.
_FREQUENCY_BASE = 8
# Each bucket's self-join is split into tiles of roughly this many sets per side.
TILE_SETS = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    ``orders`` is the number of frequency orderings used to filter candidates. It affects performance, not results.
    """

    width: int = 5
    percent: int = 75
    orders: int = 3

    def slack(self, size: Column) -> Column:
        """Return the maximum number of a set's shingles that a matching set may be missing."""
        return F.floor(size.cast("long") * (100 - self.percent) / 100)

    def reached(self, overlap: Column, total_size: Column) -> Column:
        """Return whether ``overlap`` shared shingles meet the threshold for two sets of combined ``total_size``."""
        return (100 + self.percent) * overlap.cast(
            "long"
        ) >= self.percent * total_size.cast("long")


DEFAULT_SIMILARITY = SimilarityConfig()


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the shingle count per text."""
    words, text_indices = split_words(pc.ascii_lower(texts))
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()
    ]
    # Zero-pad short, non-empty texts to the width of one shingle.
    word_counts = np.bincount(text_indices, minlength=len(texts))
    pad_indices = np.repeat(
        np.arange(len(texts)),
        np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0),
    )
    pad_offsets = word_counts.cumsum()[pad_indices]
    hashes = np.insert(hashes, pad_offsets, 0)
    text_indices = np.insert(text_indices, pad_offsets, pad_indices)

    shingles, starts = hash_word_ngrams(hashes, text_indices, width)
    shingles = shingles.view(np.int64)
    text_indices = text_indices[starts]
    for start, end in pairwise(sizes_to_offsets(np.bincount(text_indices))):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(text_indices, shingles)
    return shingles[distinct_mask], np.bincount(
        text_indices[distinct_mask], minlength=len(texts)
    )


def _shingle_documents(
    docs: DataFrame, width: int, hash_fraction: float = 1.0
) -> DataFrame:
    """Return ``doc_id``, set ``size``, ``fingerprint`` and the ``shingles`` in the lowest ``hash_fraction`` of hashes."""
    max_hash = min(int(hash_fraction * 2**64), 2**64 - 1) - 2**63

    def shingle_batch(texts: pa.Array) -> pa.Array:
        shingles, sizes = _build_shingle_sets(texts, width)
        offsets = sizes_to_offsets(sizes)
        in_range = shingles <= max_hash
        fingerprints = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ]
        shingle_lists = pa.ListArray.from_arrays(
            sizes_to_offsets(in_range)[offsets], shingles[in_range]
        )
        columns = (
            pa.array(sizes, pa.int32()),
            pa.array(fingerprints, pa.binary()),
            shingle_lists,
        )
        return pa.StructArray.from_arrays(columns, ["size", "fingerprint", "shingles"])

    sets = batch_udf(
        lambda: shingle_batch,
        "size int, fingerprint binary, shingles array<bigint>",
        sanitize_text(),
    )
    return docs.select("doc_id", sets.alias("set")).select("doc_id", "set.*")


def _prefilter_candidates(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc_id``, ``size`` and set ``id``, and the ids (as ``doc_id``) of sets that may match."""
    hash_fraction = _PREFILTER_FACTOR * (100 - similarity.percent) / 100
    with materialized(
        _shingle_documents(docs, similarity.width, hash_fraction), "hash-prefixes"
    ) as prefixes:
        valid = prefixes.filter("doc_id IS NOT NULL AND size > 0")
        skipped = (
            prefixes.filter("doc_id IS NULL OR size = 0")
            .drop("shingles")
            .withColumn("id", F.col("doc_id"))
        )
        set_ids = materialize(
            valid.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "set-names"
        )
        members = materialize(
            valid.join(set_ids, "fingerprint").select(skipped.columns).union(skipped),
            "members",
        )

        duplicates = broadcast_if_small(
            members.filter("doc_id <> id").select("doc_id", "fingerprint")
        )
        canonical = valid.join(duplicates, ["doc_id", "fingerprint"], "left_anti")
        postings = canonical.select("doc_id", F.explode("shingles").alias("shingle"))
        doc_freqs = postings.groupBy("shingle").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
        )
        singletons = doc_freqs.filter("holders = 1").selectExpr(
            "doc_id", "-1 AS spare", "0 AS texts"
        )
        slack = canonical.select("doc_id", similarity.slack(F.col("size")), F.lit(1))
        is_candidate = (F.sum("spare") >= 0) | (F.sum("texts") > 1)
        candidates = (
            singletons.union(slack)
            .groupBy("doc_id")
            .agg(is_candidate.alias("has_hope"))
            .filter("has_hope")
        )
        return members, materialize(candidates.select("doc_id"), "hopeful")


def _compute_prefixes(sets: pa.StructArray, similarity: SimilarityConfig) -> pa.Array:
    """Compute each set's ``prefix`` for the first frequency ordering, and ``further`` ones as 32-bit hashes.

    The prefix length is the set's slack plus one. ``frequent`` holds the frequency levels of shingles above level 0.
    """
    primary, secondary = [], []
    for shingle_list, frequent in zip(
        sets.field("shingles"), sets.field("frequent"), strict=True
    ):
        shingles = shingle_list.values.to_numpy()
        levels = np.zeros(len(shingles), np.uint64)
        if frequent.is_valid:
            frequent_shingles, frequent_levels = (
                column.to_numpy() for column in frequent.values.flatten()
            )
            levels[np.searchsorted(shingles, frequent_shingles)] = frequent_levels
        tiebreak = splitmix64(shingles + np.arange(similarity.orders)[:, None])
        length = len(shingles) * (100 - similarity.percent) // 100 + 1
        prefixes = shingles[
            np.argsort(
                levels << np.uint64(60) | tiebreak >> np.uint64(4), kind="stable"
            )[:, :length]
        ]
        primary.append(prefixes[0])
        secondary.append(list(prefixes[1:].astype(np.int32)))
    columns = pa.array(primary, pa.list_(pa.int64())), pa.array(
        secondary, pa.list_(pa.list_(pa.int32()))
    )
    return pa.StructArray.from_arrays(columns, ["prefix", "further"])


def _with_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``id``, ``size``, ``shingles`` and prefixes of each distinct set; see ``_compute_prefixes``."""
    postings = sets.select(
        "doc_id", "fingerprint", F.explode("shingles").alias("shingle")
    )
    counts = (
        postings.groupBy("shingle").count().filter(F.col("count") >= _FREQUENCY_BASE)
    )
    level = F.floor(F.log(float(_FREQUENCY_BASE), "count")).cast("int")
    levels = broadcast_if_small(
        materialize(counts.select("shingle", level.alias("level")), "shingle-levels")
    )
    key_cols = ["doc_id", "fingerprint"]
    grouped = postings.join(levels, "shingle").groupBy(key_cols)
    frequent = grouped.agg(
        F.collect_set(F.struct("shingle", "level")).alias("frequent")
    )
    prefixes = batch_udf(
        lambda: partial(_compute_prefixes, similarity=similarity),
        "prefix array<bigint>, further array<array<int>>",
        F.struct("shingles", "frequent"),
    )
    with_prefixes = (
        sets.dropDuplicates(key_cols)
        .join(frequent, key_cols, "left")
        .withColumn("prefixes", prefixes)
    )
    return with_prefixes.selectExpr("doc_id AS id", "size", "shingles", "prefixes.*")


def _with_component(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the connected component of ``node_col``. An isolated node is its own component."""
    joined = df.join(components.toDF(node_col, "parent"), node_col, "left")
    return joined.withColumn(output_col, F.coalesce("parent", node_col)).drop("parent")


def _distinct_pairs(df: DataFrame, other_col: str) -> DataFrame:
    pairs = df.select(
        F.least("id", other_col).alias("id_a"),
        F.greatest("id", other_col).alias("id_b"),
    )
    return pairs.filter("id_a < id_b").distinct()


class _PrefixIndex:
    """Materialized index of a corpus's candidate sets, with their prefixes and buckets.

    Both sides of every join on a shingle or a set are plain scans, which lets Spark split skewed partitions.
    """

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        self.similarity = similarity
        self.members, candidate_ids = _prefilter_candidates(docs, similarity)
        texts = docs.select("doc_id", "text").join(
            broadcast_if_small(candidate_ids), "doc_id", "left_semi"
        )
        with materialized(
            _shingle_documents(texts, similarity.width), "shingles"
        ) as sets:
            self.sets = materialize(_with_prefixes(sets, similarity), "sets")
        self.postings = materialize(self._postings(), "postings")

    def _postings(self) -> DataFrame:
        """Bucket sets by each ``shingle`` of their first prefix, with the bucket's most central set as ``pivot``.

        Applies a positional filter: two sets overlap by at most the ``rest`` shingles from their first shared one on.
        A posting is dropped if that bound misses the threshold even against the bucket's smallest set. Pivot ties
        are broken by a hash of the id, so that all buckets of a duplicate group choose the same pivot.
        """
        exploded = self.sets.select(
            "id", "size", F.posexplode("prefix").alias("position", "shingle")
        )
        postings = exploded.selectExpr(
            "shingle", "id", "size", "size - position AS rest"
        )
        buckets = postings.groupBy("shingle").agg(
            F.max_by(
                "id", F.col("rest") / F.col("size") + F.xxhash64("id") / 1e30
            ).alias("pivot"),
            F.min("size").alias("smallest"),
            F.count("*").alias("sets"),
        )
        shared_buckets = materialize(buckets.filter("sets > 1").drop("sets"), "buckets")
        can_match = self.similarity.reached(
            F.col("rest"), F.col("size") + F.col("smallest")
        )
        return (
            postings.join(shared_buckets, "shingle").filter(can_match).drop("smallest")
        )

    def pairs_with_pivots(self) -> DataFrame:
        """Pair each set with the pivots of its buckets, which finds most of each duplicate group at linear cost."""
        return _distinct_pairs(self.postings, "pivot")

    def pairs_across(self, components: DataFrame | None) -> DataFrame:
        """Return candidate pairs that share a bucket, excluding those already connected in ``components``.

        A bucket's largest component is never self-joined, so the cost of a large group already connected
        through pivots is driven by the sets outside it.
        """
        postings = self.postings.drop("pivot")
        if components is None:
            labeled = postings.withColumn("component", F.col("id"))
        else:
            labeled = materialize(
                _with_component(postings, components, "id", "component"),
                "placed-postings",
            )
        counts = labeled.groupBy("shingle", "component").count().groupBy("shingle")
        buckets = counts.agg(
            F.max(F.struct("count", "component")).alias("largest"),
            F.sum("count").alias("sets"),
        )
        mixed_buckets = buckets.filter("sets > largest.count").select(
            "shingle",
            F.col("largest.component").alias("largest"),
            F.ceil((F.col("sets") - F.col("largest.count")) / TILE_SETS).alias("rows"),
            F.ceil(F.col("sets") / TILE_SETS).alias("columns"),
        )
        mixed_postings = materialize(
            labeled.join(materialize(mixed_buckets, "mixed-buckets"), "shingle"),
            "contested",
        )

        def assign_tiles(df: DataFrame, hash_col: str, explode_col: str) -> DataFrame:
            all_tiles = F.explode(
                F.sequence(F.lit(0).cast("long"), F.col(explode_col) - 1)
            )
            return df.withColumn(
                hash_col, F.pmod(F.xxhash64("id"), hash_col)
            ).withColumn(explode_col, all_tiles)

        join_keys = ["shingle", "rows", "columns"]
        left = assign_tiles(
            mixed_postings.filter("component <> largest"), "rows", "columns"
        )
        right = assign_tiles(mixed_postings, "columns", "rows")
        pairs = left.join(
            right.select(
                *join_keys, F.struct("id", "size", "rest", "component").alias("other")
            ),
            join_keys,
        )
        can_match = self.similarity.reached(
            F.least("rest", "other.rest"), F.col("size") + F.col("other.size")
        )
        cross_component_pairs = pairs.filter(
            "other.component = largest OR other.component > component"
        )
        return _distinct_pairs(cross_component_pairs.filter(can_match), "other.id")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the ``pairs`` that pass the remaining prefix filters and meet the threshold, with ``jaccard``."""

        def join_pair_values(df: DataFrame, value_col: str) -> DataFrame:
            values = self.sets.select("id", value_col)
            if 2 * df.count() <= MAX_BROADCAST_ROWS:
                required_ids = df.select(F.explode(F.array("id_a", "id_b")).alias("id"))
                values = values.join(F.broadcast(required_ids), "id", "left_semi")
            return df.join(values.toDF("id_a", "a"), "id_a").join(
                values.toDF("id_b", "b"), "id_b"
            )

        prefix_pairs = join_pair_values(materialize(pairs, "proposed"), "further")
        candidates = prefix_pairs.filter(
            F.forall(F.zip_with("a", "b", F.arrays_overlap), lambda overlap: overlap)
        )
        set_pairs = join_pair_values(
            materialize(candidates.select("id_a", "id_b"), "candidates"), "shingles"
        )
        counts = set_pairs.select(
            "id_a",
            "id_b",
            F.size(F.array_intersect("a", "b")),
            F.size("a") + F.size("b"),
        )
        overlaps = materialize(
            counts.toDF("id_a", "id_b", "shared", "sizes"), "overlaps"
        )
        matches = overlaps.filter(
            self.similarity.reached(F.col("shared"), F.col("sizes"))
        )
        return matches.selectExpr(
            "id_a", "id_b", "shared / (sizes - shared) AS jaccard"
        )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the mapping from documents to sets.

    Pairs have ``id_a``, ``id_b`` and ``jaccard``. The mapping has ``doc_id`` and ``id``, the smallest doc_id with
    the same set. A group of n near-duplicates has up to n²/2 pairs; ``find_duplicate_groups`` avoids
    enumerating them, and documents the edge cases.
    """
    with enable_shuffle_cleanup(docs.sparkSession):
        index = _PrefixIndex(docs, similarity)
        return index.verified(index.pairs_across(None)), index.members.select(
            "doc_id", "id"
        )


def find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's smallest doc_id).

    The result is exact. Pairs are skipped only if a filter rules them out or they are already connected.

    Text is split on ASCII whitespace, with A-Z lowercased, and is never truncated. A text shorter than the
    shingle width has one shingle. A null text or one without words has no shingles and matches nothing.
    A row with a null id matches nothing and has a null component. Rows that share an id are treated as one
    document, which matches whenever any of its texts does. Other columns are ignored.
    """
    with enable_shuffle_cleanup(docs.sparkSession):
        index = _PrefixIndex(docs, similarity)
        pivot_components = connected_components(
            index.verified(index.pairs_with_pivots()).select("id_a", "id_b")
        )
        new_edges = index.verified(index.pairs_across(pivot_components)).select(
            "id_a", "id_b"
        )
        components = connected_components(
            pivot_components.union(new_edges).union(
                index.members.select("doc_id", "id")
            )
        )
    labeled = _with_component(index.members, components, "doc_id", "component_id")
    return labeled.selectExpr("doc_id", "bigint(size) AS n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest doc_id of each group from ``find_duplicate_groups``.

    Rows with the same id and text are reduced to one. All rows with a null id are kept.
    """
    counts = (
        find_duplicate_groups(docs, similarity)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicates = materialize(
        counts.filter("doc_id <> component_id OR count > 1"), "copies"
    )
    unique = docs.join(
        broadcast_if_small(duplicates), docs.doc_id == duplicates.doc_id, "left_anti"
    )
    repeated = duplicates.filter("doc_id = component_id")
    if repeated.isEmpty():
        return unique
    return unique.union(
        docs.join(repeated, docs.doc_id == repeated.doc_id, "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def run_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle set size and the smallest doc_id in its near-duplicate group."""
    return find_duplicate_groups(read_corpus(spark, data_dir))
