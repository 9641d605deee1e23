"""Cluster near-duplicate texts using MinHash LSH, exact Jaccard verification and union-find.

1. Exact duplicates are aggregated into one row per distinct text (``originals``).
2. Distinct texts that share an LSH bucket, directly or transitively, form a *neighbourhood*.
3. Each neighbourhood is verified on the full shingle sets, one *tile* (a pair of blocks) at a time.
   Nearly all fit in a single tile, so each text is shuffled once. Verification returns only a
   spanning forest rather than every similar pair.
4. An oversized neighbourhood would need too many tiles. In a large corpus, random collisions chain
   unrelated texts into one neighbourhood. It then has more pairs than its buckets combined, so each
   bucket is verified separately.
5. Neighbourhoods that are still oversized, due to boilerplate or many near duplicates, are pruned
   with the lossless prefix and position filters of Xiao et al. (WWW 2008). The most central text
   for each prefix shingle then probes the blocks that contain the shingle. This links near
   duplicates in linear time, and only texts not yet connected to that centre probe in a second pass.
6. Distributed union-find merges the verified links into connected components.

Bucket sizes are not capped: every bucket yields the connected components of all its true links.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import (
    Ragged,
    binary_to_matrix,
    matrix_to_binary,
    argsort_hashes,
    mix64,
    concat_ranges,
    run_offsets,
)
from starcast.llm.frames import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    store,
    make_text_udf,
    expand_struct,
)
from starcast.llm.shared_keys import SharedKeys, map_with_shared_keys
from starcast.llm.text import SLICE_BYTES, minhash_bands, iter_text_slices
from starcast.llm.tiles import assign_tiles
from starcast.llm.union_find import EDGE_SCHEMA, connected_components, compute_roots
from starcast.operators.records import union_all
from starcast.operators.skew import (
    skew_join,
    repartition_for_parallelism,
    find_weighted_hot_keys,
)
from starcast.sources.storage import release

# A text's weight is its shingle count plus a fixed overhead, which also bounds the texts per block.
BLOCK_WEIGHT = 500_000
PER_TEXT_OVERHEAD = 500

# A neighbourhood with more blocks than this is considered oversized.
MAX_TILED_BLOCKS = 8

# Prefix filtering costs about as much as tiling this many blocks, even when it prunes every pair.
PREFIX_COST_IN_BLOCKS = 16

_MAX_CELLS_PER_BATCH = 1 << 22

# For values in under 1/N of the sets, enumerating pairs is faster than a matrix product.
_RARE_FREQUENCY_DIVISOR = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for candidate generation.

    Texts are linked if their ``shingles`` have a Jaccard similarity of at least ``percent``. Each
    text gets ``n_bands`` band keys of ``band_size`` min-hashes. Each entry of ``tables`` lists the
    bands that make up one hash table's bucket key. Tasks process ``slice_bytes`` of text at a time.
    """

    shingles: Callable[[pa.Array], Ragged]
    percent: int
    n_bands: int
    band_size: int
    tables: tuple[tuple[int, ...], ...]
    slice_bytes: int = SLICE_BYTES

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be above 0 and at most 100 percent")

    def sketch(self, texts: pa.Array) -> dict:
        """Compute the shingle count and MinHash bands of each text."""
        sets = self.shingles(texts)
        bands = minhash_bands(sets, self.n_bands, self.band_size)
        return {"size": sets.lengths, "bands": matrix_to_binary(bands)}

    def sketch_of(self, text: str) -> Column:
        """Apply :meth:`sketch` to the named column and return a struct column."""
        return make_text_udf(self.sketch, "size long, bands binary", self.slice_bytes)(
            text
        )

    def buckets(self, originals: pa.Table) -> Ragged:
        """Return each distinct text's bucket key in every hash table."""
        bands = binary_to_matrix(originals["bands"], np.uint64)
        keys = sum(bands[:, list(band_indices)] for band_indices in zip(*self.tables))
        return Ragged(keys.ravel(), len(self.tables) * np.arange(len(bands) + 1))

    def shingle_rows(self, members: pa.Table) -> Ragged:
        """Return the shingles of each row's ``text``."""
        return Ragged.stack(
            map(self.shingles, iter_text_slices(members["text"], self.slice_bytes))
        )

    def verify(self, members: pa.Table) -> pa.Table:
        """Link each text to the minimum id in its component of similar texts within a ``block``."""
        members = members.sort_by([("block", "ascending"), ("id", "ascending")])
        ids = members["id"].to_numpy()
        run_lengths = np.diff(run_offsets(members["block"].to_numpy()))
        roots = ids.copy()
        block_sizes = run_lengths.repeat(run_lengths)
        if (in_pair := block_sizes == 2).any():
            roots[in_pair] = self._roots_in_pairs(members.filter(in_pair))
        if (in_group := block_sizes > 2).any():
            roots[in_group] = self._roots_in_groups(members.filter(in_group))
        return pa.table({"id": ids, "root": roots}).filter(ids != roots)

    def _roots_in_pairs(self, members: pa.Table) -> np.ndarray:
        """Compute roots for two-text blocks, the common case, using the size of their union."""
        sets = self.shingle_rows(members).distinct()
        pairs = members["id"].to_numpy().reshape(-1, 2)
        pair_shingles = Ragged(sets.values, sets.offsets[::2])
        union_sizes = pair_shingles.distinct().lengths
        is_similar = (
            100 * (pair_shingles.lengths - union_sizes) >= self.percent * union_sizes
        )
        return np.where(is_similar[:, None], pairs[:, :1], pairs).ravel()

    def _roots_in_groups(self, members: pa.Table) -> np.ndarray:
        sets = self.shingle_rows(members)
        ids = members["id"].to_numpy()
        set_ids, roots = sets.rows, ids.copy()
        for start, end in pairwise(run_offsets(members["block"].to_numpy()).tolist()):
            block_slice = slice(sets.offsets[start], sets.offsets[end])
            overlaps = _intersection_sizes(
                sets.values[block_slice], set_ids[block_slice] - start, end - start
            )
            sizes = overlaps.diagonal()
            is_similar = 100 * overlaps >= self.percent * (
                sizes + sizes[:, None] - overlaps
            )
            local_roots = (
                0
                if is_similar[0].all()
                else compute_roots(*is_similar.nonzero(), end - start)
            )
            roots[start:end] = ids[start + local_roots]
        return roots

    def scoped_shingles(self, members: pa.Table) -> Ragged:
        """Return each text's shingle set, salted so that different neighbourhoods do not match."""
        sets = self.shingle_rows(members).distinct()
        salts = mix64(members["neighbourhood"].to_numpy().view(np.uint64))
        return sets.holding(mix64(sets.values + np.repeat(salts, sets.lengths)))

    def prefixes(self, members: pa.Table, shared: SharedKeys) -> pa.Table:
        """Return each text's prefix: the shingles that could be its rarest one shared with a match.

        The overlap of two texts is limited to their rarest shared shingle and the more frequent
        ones after it. This gives an upper bound on the other text's size, returned as ``reach``.
        """
        rows = shared.keys.rows
        n_shared = shared.keys.lengths
        rarest_first = shared.keys.values[
            np.lexsort((shared.keys.values, shared.counts, rows))
        ]
        max_overlap = -concat_ranges(-n_shared, n_shared)
        size = shared.n_keys[rows]
        entries = {
            "id": members["id"].to_numpy()[rows],
            "shingle": rarest_first.view(np.int64),
            "size": size,
            "reach": (100 + self.percent) * max_overlap // self.percent - size,
        }
        return pa.table(entries).filter(100 * max_overlap >= self.percent * size)


def _count_co_occurrences(
    set_ids: np.ndarray, run_lengths: np.ndarray, n_sets: int
) -> np.ndarray:
    """Count how often each pair of different sets appears in the same run of ``set_ids``."""
    n_following = -concat_ranges(1 - run_lengths, run_lengths)
    following_ids = set_ids[concat_ranges(np.arange(1, len(set_ids) + 1), n_following)]
    counts = np.bincount(
        set_ids.repeat(n_following) * n_sets + following_ids, minlength=n_sets**2
    )
    counts = counts.reshape(n_sets, n_sets)
    return counts + counts.T


def _intersection_sizes(
    values: np.ndarray, set_ids: np.ndarray, n_sets: int
) -> np.ndarray:
    """Return pairwise intersection sizes. ``values`` must be ordered by set and may repeat."""
    order = argsort_hashes(values)
    values = values[order]
    set_ids = set_ids[order]
    is_first = np.ones(len(order), dtype=bool)
    is_first[1:] = (values[1:] != values[:-1]) | (set_ids[1:] != set_ids[:-1])
    set_ids = set_ids[is_first]
    frequencies = np.diff(run_offsets(values[is_first]))
    is_frequent = frequencies > max(1, n_sets // _RARE_FREQUENCY_DIVISOR)
    frequent_mask = is_frequent.repeat(frequencies)
    overlaps = np.diag(np.bincount(set_ids[~frequent_mask], minlength=n_sets))
    if (is_rare := ~is_frequent & (frequencies > 1)).any():
        overlaps += _count_co_occurrences(
            set_ids[is_rare.repeat(frequencies)], frequencies[is_rare], n_sets
        )
    set_ids = set_ids[frequent_mask]
    frequencies = frequencies[is_frequent]
    columns = np.repeat(np.arange(len(frequencies)), frequencies)
    batch_width = max(1, min(len(frequencies), _MAX_CELLS_PER_BATCH // n_sets))
    for start in range(0, len(frequencies), batch_width):
        batch = slice(*columns.searchsorted((start, start + batch_width)))
        incidence = np.zeros((n_sets, batch_width), dtype=np.float32)
        incidence[set_ids[batch], columns[batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _link_to_bucket_leaders(originals: pa.Table, shared: SharedKeys) -> pa.Table:
    """Link each distinct text to its bucket leaders, connecting all texts that share a bucket."""
    leaders = shared.keys.holding(shared.leaders)
    ids = originals["id"].to_numpy()[leaders.rows]
    links = pa.table({"id": ids, "root": leaders.values}).filter(ids != leaders.values)
    return links.group_by(["id", "root"], use_threads=False).aggregate([])


def _find_shared_buckets(sketches: pa.Table, shared: SharedKeys) -> pa.Table:
    """Return each text's shared ``buckets`` and its total number of candidates across them."""
    n_candidates = shared.keys.holding(shared.counts - 1).sums()
    with_counts = sketches.select(["id", "neighbourhood"]).append_column(
        "n_candidates", [n_candidates]
    )
    return with_counts.append_column("buckets", shared.keys.to_lists())


def _find_links_within_blocks(
    members_df: DataFrame, total_weight: int, config: SimilarityConfig
) -> DataFrame:
    """Verify (block, id, text) rows within each block, batching small blocks into one UDF call."""
    bin_id = F.pmod(
        F.xxhash64("block"), F.lit(math.ceil(4 * total_weight / BLOCK_WEIGHT) + 1)
    )
    binned_df = repartition_for_parallelism(
        members_df.select(bin_id.alias("bin"), "block", "id", "text"), "bin"
    )
    return binned_df.groupBy("bin").applyInArrow(
        lambda table: config.verify(table), EDGE_SCHEMA
    )


def _probe_prefix_entries(
    entries_df: DataFrame,
    probe_condition: Column,
    members_df: DataFrame,
    config: SimilarityConfig,
) -> DataFrame | None:
    """Verify the entries matching ``probe_condition`` against all texts with the same shingle."""
    probes_df = entries_df.filter(probe_condition)
    targets_df = skew_join(
        entries_df, probes_df.select("shingle").distinct(), ["shingle"], "left_semi"
    )
    target_blocks_df = targets_df.groupBy("shingle", "block").agg(
        F.min("size").alias("smallest")
    )
    probes_df = skew_join(
        probes_df.drop("block"), target_blocks_df, ["shingle"], "inner"
    ).filter("reach >= smallest")
    sides = [
        side_df.select("block", "id", "size", F.lit(is_probe).alias("is_guest"))
        for side_df, is_probe in ((targets_df, False), (probes_df, True))
    ]
    block_members_df = store(sides[0].union(sides[1]).distinct())
    weight = F.col("size") + PER_TEXT_OVERHEAD
    total_weight = block_members_df.agg(F.sum(weight)).first()[0]
    if not total_weight:
        return None
    tiles_df = assign_tiles(block_members_df, weight, BLOCK_WEIGHT)
    tiles_df = tiles_df.select(
        F.xxhash64("block", "slice").alias("block"), "id"
    ).distinct()
    return _find_links_within_blocks(
        tiles_df.join(members_df, "id"), 2 * total_weight, config
    )


def _build_prefix_index(
    members_df: DataFrame, total_weight: int, config: SimilarityConfig
) -> DataFrame:
    """Return (block, id, size, shingle, reach, centre) for prefix shingles that can yield links."""
    schema = "id long, shingle long, size long, reach long"
    entries_df = store(
        map_with_shared_keys(
            members_df, total_weight, config.scoped_shingles, config.prefixes, schema
        )
    )
    shingle_stats_df = entries_df.groupBy("shingle").agg(
        F.max_by("id", F.struct(F.col("reach") / F.col("size"), "id")).alias("centre"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
        F.count("*").alias("n_texts"),
    )
    candidates_df = skew_join(
        entries_df, shingle_stats_df.filter("n_texts > 1"), ["shingle"], "inner"
    )
    candidates_df = candidates_df.filter("reach >= smallest AND size <= farthest")
    prefix = F.collect_list(F.struct("shingle", "reach", "centre")).alias("prefix")
    prefixes_df = candidates_df.groupBy("id", "size").agg(prefix)
    prefixes_df = store(
        prefixes_df.join(members_df.select("id", "neighbourhood"), "id")
    )
    n_blocks = F.ceil(F.sum(F.col("size") + PER_TEXT_OVERHEAD) / BLOCK_WEIGHT).alias(
        "n_blocks"
    )
    blocked_df = skew_join(
        prefixes_df,
        prefixes_df.groupBy("neighbourhood").agg(n_blocks),
        ["neighbourhood"],
    )
    block_id = F.xxhash64("neighbourhood", F.pmod(F.xxhash64("id"), F.col("n_blocks")))
    return store(
        blocked_df.select(block_id.alias("block"), "id", "size", "prefix")
    ).select("block", "id", "size", F.inline("prefix"))


def _find_dense_links(
    members_df: DataFrame, total_weight: int, config: SimilarityConfig
) -> list[DataFrame]:
    """Return link DataFrames whose union connects the similar texts in oversized neighbourhoods."""
    entries_df = _build_prefix_index(members_df, total_weight, config)
    links_df = _probe_prefix_entries(
        entries_df, F.col("id") == F.col("centre"), members_df, config
    )
    if links_df is None:
        return []
    roots_df = connected_components(links_df)
    for join_key in ("id", "centre"):
        entries_df = skew_join(
            entries_df, roots_df.toDF(join_key, f"{join_key}_root"), [join_key]
        )
    is_disconnected = F.coalesce("id_root", "id") != F.coalesce("centre_root", "centre")
    entries_df = store(entries_df.withColumn("is_apart", is_disconnected))
    links_df = _probe_prefix_entries(entries_df, F.col("is_apart"), members_df, config)
    return [roots_df] if links_df is None else [roots_df, links_df]


def _split_sparse_neighbourhoods(
    members_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Split a ``neighbourhood`` into one per bucket when that reduces the number of pairs.

    Texts in a split neighbourhood get one row per shared bucket.
    """
    sketches_df = store(
        expand_struct(members_df, config.sketch_of("text")).drop("text", "size")
    )
    n_keys = sketches_df.count() * len(config.tables)
    schema = "id long, neighbourhood long, n_candidates long, buckets array<long>"
    buckets_df = store(
        map_with_shared_keys(
            sketches_df, n_keys, config.buckets, _find_shared_buckets, schema
        )
    )
    is_sparse = (F.avg("n_candidates") < F.count("*") - 1).alias("is_sparse")
    buckets_df = skew_join(
        buckets_df,
        buckets_df.groupBy("neighbourhood").agg(is_sparse),
        ["neighbourhood"],
    )
    neighbourhood_ids = F.when(F.col("is_sparse"), F.col("buckets")).otherwise(
        F.array("neighbourhood")
    )
    split_df = store(
        members_df.join(buckets_df.select("id", neighbourhood_ids.alias("parts")), "id")
    )
    return split_df.select(
        "id", F.explode("parts").alias("neighbourhood"), "size", "text"
    )


def _find_tiled_links(
    members_df: DataFrame, config: SimilarityConfig, max_blocks: int
) -> tuple[DataFrame, DataFrame, int]:
    """Verify neighbourhoods of up to ``max_blocks`` blocks, one tile at a time.

    Returns the links, the members of the remaining oversized neighbourhoods and their total weight.
    """
    weight = F.sum(F.col("size") + PER_TEXT_OVERHEAD)
    n_blocks = F.greatest(F.ceil(weight / BLOCK_WEIGHT), F.lit(2))
    sizes_df = members_df.groupBy("neighbourhood").agg(
        weight.alias("weight"), n_blocks.alias("n_blocks")
    )
    is_oversized = F.col("n_blocks") > max_blocks
    replication_factor = F.when(is_oversized, 1).otherwise(F.col("n_blocks") - 1)
    total_weights = dict(
        sizes_df.groupBy(is_oversized)
        .agg(F.sum(replication_factor * F.col("weight")))
        .collect()
    )
    multi_tile_df = store(
        sizes_df.filter("n_blocks > 2").drop("weight").hint("rebalance")
    )
    members_df = skew_join(members_df, multi_tile_df, ["neighbourhood"]).fillna(
        2, "n_blocks"
    )

    own_block = F.pmod(F.xxhash64("id"), F.col("n_blocks"))
    other_blocks = F.array_remove(
        F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1), own_block
    )
    tile_id = F.xxhash64(
        "neighbourhood", F.least(own_block, "other"), F.greatest(own_block, "other")
    )
    tiled_df = members_df.filter(~is_oversized).withColumn(
        "other", F.explode(other_blocks)
    )
    links_df = _find_links_within_blocks(
        tiled_df.withColumn("block", tile_id), total_weights.get(False, 0), config
    )
    return (
        links_df,
        members_df.filter(is_oversized).drop("n_blocks"),
        total_weights.get(True, 0),
    )


def _find_verified_links(members_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return enough (id, root) links to connect all similar texts that share a bucket."""
    links_df, oversized_df, oversized_weight = _find_tiled_links(
        members_df, config, MAX_TILED_BLOCKS
    )
    if oversized_weight:
        split_df = _split_sparse_neighbourhoods(store(oversized_df), config)
        extra_links_df, oversized_df, oversized_weight = _find_tiled_links(
            split_df, config, PREFIX_COST_IN_BLOCKS
        )
        links_df = links_df.union(store(extra_links_df.distinct()))
    if not oversized_weight:
        return links_df
    # A text can be in several oversized buckets, so each occurrence gets its own surrogate id.
    rekeyed_df = store(
        oversized_df.withColumns(
            {"own": F.col("id"), "id": F.monotonically_increasing_id()}
        )
    )
    if not (
        dense_link_dfs := _find_dense_links(
            rekeyed_df.drop("own"), oversized_weight, config
        )
    ):
        return links_df
    extra_links_df = store(union_all(dense_link_dfs))
    for join_key in ("root", "id"):
        id_map_df = rekeyed_df.select(F.col("id").alias(join_key), "own")
        extra_links_df = (
            skew_join(extra_links_df, id_map_df, [join_key], "inner")
            .drop(join_key)
            .withColumnRenamed("own", join_key)
        )
    return links_df.unionByName(extra_links_df)


def _get_candidate_members(
    texts_df: DataFrame, originals: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the distinct texts that share a bucket, with their ``neighbourhood`` and ``text``."""
    sketches_df = originals.filter("size > 0").select("id", "bands")
    n_keys = sketches_df.count() * len(config.tables)
    candidate_links_df = map_with_shared_keys(
        sketches_df, n_keys, config.buckets, _link_to_bucket_leaders, EDGE_SCHEMA
    )
    candidates_df = (
        connected_components(candidate_links_df)
        .toDF("id", "neighbourhood")
        .join(originals, "id")
    )
    # Salting the join key with ``place`` selects one occurrence of each text and spreads its
    # duplicates across shuffle partitions.
    salt = F.xxhash64("place", *FINGERPRINT_COLUMNS).alias("spot")
    return store(
        candidates_df.select(
            salt, *FINGERPRINT_COLUMNS, "id", "place", "neighbourhood", "size"
        )
        .hint("shuffle_hash")
        .join(
            texts_df.select(salt, *FINGERPRINT_COLUMNS, "text"),
            ["spot", *FINGERPRINT_COLUMNS],
        )
        .withColumn("text", F.make_valid_utf8("text"))
        .dropDuplicates(["id"])
    )


def find_canonical_positions(
    texts_df: DataFrame, config: SimilarityConfig, repeats_only: bool = False
) -> DataFrame:
    """Map each (place, text) row to (place, size, first), where ``first`` is its canonical place.

    ``place`` is any non-null sortable value, and the canonical place is the minimum in the text's
    connected component. A text without shingles is never linked, even to its exact duplicates.
    ``repeats_only`` excludes the canonical rows and returns only the duplicates.
    """
    texts_df = texts_df.select("place", *fingerprint("text"), "text")
    distinct_df = store(
        expand_struct(texts_df, config.sketch_of("text"))
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            F.min("place").alias("place"),
            F.count("*").alias("n_copies"),
            *(F.first(name).alias(name) for name in ("size", "bands")),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )
    members_df = _get_candidate_members(texts_df, distinct_df, config)
    links_df = _find_verified_links(
        members_df.select("id", "neighbourhood", "size", "text"), config
    )
    components_df = store(
        connected_components(links_df).join(members_df.drop("text"), "id")
    )
    release(members_df)

    near_matches_df = skew_join(
        components_df,
        components_df.groupBy("root").agg(F.min("place").alias("first")),
        ["root"],
    )
    duplicated_df = distinct_df.filter("n_copies > 1")
    exact_matches_df = (
        duplicated_df if repeats_only else distinct_df
    ).withColumnRenamed("place", "first")
    canonical_df = (
        union_all(
            df.select(*FINGERPRINT_COLUMNS, "size", "first")
            for df in (exact_matches_df, near_matches_df)
        )
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(*(F.min(name).alias(name) for name in ("size", "first")))
    )
    result_df = texts_df.select(
        "place", F.xxhash64("place").alias("spot"), *FINGERPRINT_COLUMNS
    )
    result_df = skew_join(
        result_df,
        canonical_df,
        FINGERPRINT_COLUMNS,
        "inner",
        find_weighted_hot_keys(duplicated_df, FINGERPRINT_COLUMNS, "n_copies"),
    )
    canonical_position = F.when(F.col("size") > 0, F.col("first")).otherwise(
        F.col("place")
    )
    result_df = result_df.select("place", "size", canonical_position.alias("first"))
    return result_df.filter("place != first") if repeats_only else result_df


def document_sort_key() -> Column:
    """Return a sort key on ``doc_id``, nulls last, with a text hash to break ties within an id."""
    return F.struct(
        F.isnull("doc_id").alias("is_unnamed"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"),
        F.xxhash64("text").alias("version"),
    )
