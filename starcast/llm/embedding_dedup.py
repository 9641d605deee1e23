"""Find near-duplicate vectors with product quantisation (PQ) and exact cosine verification.

Identical vectors are first deduplicated into one row with a count. Each distinct vector is assigned
to one inverted list (its ``home``), and only its PQ code of a few bytes is shuffled to the lists it
probes. Within a list, the assigned vectors are "hosts" and the probing vectors are "guests".
Asymmetric distances between guest codes and exact host vectors give a candidate set that is
guaranteed to contain every match in the probed lists. Only candidate vectors are fetched for exact
verification. Hosts and guests are partitioned into tiles of bounded size, and verification returns
link counts and a spanning forest instead of the matching pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.numbers import hash_to_unit_interval, is_finite
from starcast.llm.arrays import Ragged, binary_to_matrix, matrix_to_binary
from starcast.llm.frames import FINGERPRINT_COLUMNS, broadcast, fingerprint, store
from starcast.llm.product_quantiser import (
    SUBSPACE_DIMENSIONS,
    ProductQuantiser,
    normalize_rows,
)
from starcast.llm.tiles import assign_tiles
from starcast.llm.union_find import connected_components, compute_roots
from starcast.operators.batches import matrix_to_lists, lists_to_matrix
from starcast.operators.skew import (
    skew_join,
    repartition_for_parallelism,
    find_weighted_hot_keys,
)

_SAMPLES_PER_LIST = 32
_MIN_SAMPLES = 8192
_CODE_BATCH_SIZE = 512


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the vector index.

    Vectors are linked when their cosine similarity is at least ``min_cosine``. Enough lists are
    probed to reach ``recall`` for pairs exactly at that threshold.

    The number of inverted lists is about twice the square root of the vector count, capped at
    ``max_lists``. The quantiser is fitted on a hash-based sample of at most ``max_sample_values``
    scalar values; all rows are indexed.
    """

    min_cosine: float = 0.9
    recall: float = 0.995
    max_lists: int = 8192
    max_sample_values: int = 1 << 24
    hosts_per_tile: int = 1024
    guests_per_tile: int = 16384


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return (vec_id, vector, usable), where ``usable`` marks finite, non-zero vectors."""
    vector = F.col("embedding").cast("array<double>")
    is_usable = F.forall(vector, is_finite) & F.exists(vector, lambda value: value != 0)
    return embeddings.select(
        "vec_id", F.col("embedding").alias("vector"), is_usable.alias("usable")
    )


def _to_scaled_matrix(batch: pa.Table | pa.RecordBatch, n_dims: int) -> np.ndarray:
    """Return the vectors as a zero-padded matrix, each scaled by a power of two to avoid rounding."""
    vectors = Ragged.from_lists(batch["vector"])
    matrix = np.zeros((len(vectors), n_dims))
    matrix[np.arange(n_dims) < vectors.lengths[:, None]] = vectors.values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _fit_quantiser(
    distinct_vectors: DataFrame, settings: IndexSettings
) -> ProductQuantiser:
    n_vectors, n_dims = distinct_vectors.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    n_dims = SUBSPACE_DIMENSIONS * math.ceil((n_dims or 1) / SUBSPACE_DIMENSIONS)
    n_lists = min(2 * math.isqrt(n_vectors), settings.max_lists)
    max_samples = max(1, settings.max_sample_values // n_dims)
    n_samples = min(max(_SAMPLES_PER_LIST * n_lists, _MIN_SAMPLES), max_samples)
    sample_key = hash_to_unit_interval(*FINGERPRINT_COLUMNS)
    sample = (
        distinct_vectors.filter(sample_key < 2 * n_samples / max(n_vectors, 1))
        .orderBy(sample_key)
        .limit(n_samples)
    )
    sample = _to_scaled_matrix(sample.select("vector").toArrow(), n_dims)
    sample = normalize_rows(sample) if len(sample) else np.eye(n_dims)
    n_lists = max(1, min(n_lists, len(sample) // _SAMPLES_PER_LIST))
    return ProductQuantiser.fit(sample, n_lists, settings.min_cosine, settings.recall)


def _encode_vectors(distinct_vectors: DataFrame, quantiser: Broadcast) -> DataFrame:
    """Quantise each distinct vector and return (id, home, probes, code, error)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = quantiser.value
        for batch in batches:
            vectors = normalize_rows(_to_scaled_matrix(batch, index.centres.shape[1]))
            probes = index.probes(vectors).astype(np.int32)
            codes, errors = index.encode(vectors, probes[:, 0])
            columns = [
                batch["id"],
                probes[:, 0],
                matrix_to_lists(probes),
                matrix_to_binary(codes),
                errors,
            ]
            yield pa.record_batch(
                columns, names=["id", "home", "probes", "code", "error"]
            )

    schema = "id long, home int, probes array<int>, code binary, error double"
    return store(distinct_vectors.select("id", "vector").mapInArrow(encode, schema))


def _generate_candidates(
    distinct_vectors: DataFrame,
    codes: DataFrame,
    quantiser: Broadcast,
    settings: IndexSettings,
) -> DataFrame:
    """Return (block, id, is_guest) for both vectors of each pair within the PQ distance bound."""

    def scan_tile(tile_key: tuple, hosts: pa.Table, guests: pa.Table) -> pa.Table:
        index = quantiser.value
        host_ids = hosts["id"].to_numpy()
        is_candidate = np.zeros(len(hosts), dtype=bool)
        guest_ids = []
        queries = normalize_rows(_to_scaled_matrix(hosts, index.centres.shape[1]))
        for batch in (
            guests.to_batches(_CODE_BATCH_SIZE) if len(hosts) and len(guests) else []
        ):
            ids, home_lists, errors = (
                batch[name].to_numpy() for name in ("id", "home", "error")
            )
            guest_codes = binary_to_matrix(batch["code"], np.uint8)
            limits = index.distance_limits(errors, settings.min_cosine).astype(
                np.float32
            )
            is_near = (
                index.asymmetric_distances(queries, home_lists, guest_codes)
                <= limits[:, None]
            )
            is_near &= ids[:, None] != host_ids
            is_candidate |= is_near.any(axis=0)
            guest_ids.append(ids[is_near.any(axis=1)])
        ids = np.concatenate([host_ids[is_candidate], *guest_ids])
        is_guest = np.arange(len(ids)) >= is_candidate.sum()
        return pa.table(
            {"block": pa.repeat(tile_key[0], len(ids)), "id": ids, "is_guest": is_guest}
        )

    # The tile layout has one row per list, at most max_lists, so it is safe to broadcast.
    probes = codes.withColumn("list", F.explode("probes")).drop("probes")
    n_hosts = F.count_if(F.col("home") == F.col("list"))
    layout = probes.groupBy("list").agg(
        F.ceil(n_hosts / settings.hosts_per_tile).alias("n_parts"),
        F.ceil(F.count("*") / settings.guests_per_tile).alias("n_slices"),
    )
    layout = F.broadcast(store(layout.filter("n_parts > 0")))

    def group_by_tile(df: DataFrame, hash_col: str, replica_col: str, *columns: str):
        df = df.join(layout, "list").withColumn(
            hash_col, F.pmod(F.xxhash64("id"), f"n_{hash_col}s")
        )
        df = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(f"n_{replica_col}s") - 1))
        )
        block = (F.col("part") * settings.max_lists + F.col("list")).alias("block")
        # Both sides of the cogroup come from the same table, so re-alias to avoid ambiguous columns.
        df = df.select(
            block, *(F.col(name).alias(name) for name in ("slice", *columns))
        )
        return repartition_for_parallelism(df, "block", "slice").groupBy(
            "block", "slice"
        )

    assigned_vectors = codes.select("id", F.col("home").alias("list")).join(
        distinct_vectors, "id"
    )
    hosts = group_by_tile(assigned_vectors, "part", "slice", "id", "vector")
    guests = group_by_tile(probes, "slice", "part", "id", "home", "code", "error")
    candidates = hosts.cogroup(guests).applyInArrow(
        scan_tile, "block long, id long, is_guest boolean"
    )
    return store(candidates.distinct())


def _rerank(tile: pa.Table, index: ProductQuantiser, min_cosine: float) -> pa.Table:
    """Verify a tile's candidates by exact cosine and return (id, root, n_links) for linked vectors.

    ``n_links`` includes every copy of a matched vector. If two vectors probe each other's home
    lists, the pair is counted only where the smaller id is the guest, to avoid double counting.
    """
    n_lists, n_dims = index.centres.shape
    ids, n_copies, home_lists = (
        tile[name].to_numpy() for name in ("id", "n_copies", "home")
    )
    vectors = _to_scaled_matrix(tile, n_dims)
    is_guest = tile["is_guest"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    hosts = np.flatnonzero(~is_guest)
    is_probed = np.zeros((n_lists, len(hosts)), dtype=bool)
    is_probed[
        lists_to_matrix(tile["probes"].combine_chunks())[hosts].T, np.arange(len(hosts))
    ] = True
    row_indices = np.arange(len(tile))
    n_links = np.zeros(len(tile), dtype=np.int64)
    roots = row_indices
    for guests in np.array_split(
        np.flatnonzero(is_guest), len(tile) // _CODE_BATCH_SIZE + 1
    ):
        cosines = (
            vectors[guests] @ vectors[hosts].T / np.outer(norms[guests], norms[hosts])
        )
        should_count = (ids[guests, None] < ids[hosts]) | ~is_probed[home_lists[guests]]
        is_linked = (cosines >= min_cosine) & should_count
        n_links[guests] += is_linked @ n_copies[hosts]
        n_links[hosts] += n_copies[guests] @ is_linked
        guest_idx, host_idx = is_linked.nonzero()
        roots = compute_roots(
            roots[guests[guest_idx]], roots[hosts[host_idx]], len(tile)
        )[roots]
    return pa.table({"id": ids, "root": ids[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each input row of (vec_id, embedding).

    ``n_links`` counts the other rows found with a cosine similarity of at least ``min_cosine``,
    computed in double precision. ``component_id`` is the smallest id in the connected component,
    and ``kept`` marks the row with that id. Vectors that are null, empty or zero, or contain a null
    or non-finite value, are never linked. Shorter vectors are zero-padded. Each row counts as a
    separate vector, so duplicate rows link to each other. Null ids sort last. Other columns are
    ignored.
    """
    vectors = _prepare_vectors(embeddings).select(
        "*", *fingerprint(F.when(F.col("usable"), F.col("vector")))
    )
    distinct_vectors = store(
        vectors.filter("usable")
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            F.first("vector").alias("vector"),
            F.min("vec_id").alias("least"),
            F.count("*").alias("n_copies"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )
    quantiser = broadcast(
        embeddings.sparkSession, _fit_quantiser(distinct_vectors, settings)
    )
    codes = _encode_vectors(distinct_vectors, quantiser)
    candidates = _generate_candidates(distinct_vectors, codes, quantiser, settings)
    indexed_vectors = codes.select("id", "home", "probes").join(distinct_vectors, "id")
    tiles = assign_tiles(candidates, F.lit(1), settings.hosts_per_tile).join(
        indexed_vectors, "id"
    )
    matches = store(
        repartition_for_parallelism(tiles, "block", "slice")
        .groupBy("block", "slice")
        .applyInArrow(
            lambda tile: _rerank(tile, quantiser.value, settings.min_cosine),
            "id long, root long, n_links long",
        )
    )

    n_links = (F.zeroifnull("n_links") + F.col("n_copies") - 1).alias("n_links")
    duplicates = store(
        distinct_vectors.join(
            connected_components(matches.filter("id != root")), "id", "left"
        )
        .join(
            matches.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left"
        )
        .select(
            *FINGERPRINT_COLUMNS,
            "least",
            n_links,
            F.coalesce("root", "id").alias("root"),
        )
        .filter("n_links > 0")
    )
    component_ids = duplicates.groupBy("root").agg(F.min("least").alias("component_id"))
    duplicates = skew_join(duplicates, component_ids, ["root"])
    keys = vectors.select("vec_id", *FINGERPRINT_COLUMNS)
    component_id = F.coalesce("component_id", "vec_id").cast("long")
    return skew_join(
        keys,
        duplicates,
        FINGERPRINT_COLUMNS,
        hot=find_weighted_hot_keys(keys, FINGERPRINT_COLUMNS, F.lit(1)),
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def measure_recall(
    embeddings: DataFrame,
    results: DataFrame,
    settings: IndexSettings = IndexSettings(),
    query_stride: int = 20,
) -> DataFrame:
    """Measure the recall of :func:`find_near_duplicate_vectors` against a brute-force search.

    Returns one row of (n_true, n_found, recall). Every row whose id is divisible by
    ``query_stride`` is compared exactly with all rows, one tile at a time. The index has no false
    positives, so recall is the link count in ``results`` divided by the true link count, or null if
    there are no true links. The cost is proportional to queries times rows.
    """
    is_query = F.col("vec_id") % query_stride == 0
    vectors = _prepare_vectors(embeddings).filter("usable")
    size_aggs = F.count("*"), F.count_if(is_query), F.max(F.size("vector"))
    n_rows, n_queries, n_dims = vectors.agg(*size_aggs).first()
    n_blocks = {
        name: n // settings.guests_per_tile + 1
        for name, n in (("part", n_queries), ("slice", n_rows))
    }

    def group_by_tile(df: DataFrame, hash_col: str, replica_col: str):
        bucket = F.pmod(F.hash("vec_id"), F.lit(n_blocks[hash_col])).alias(hash_col)
        replica = F.explode(
            F.sequence(F.lit(0), F.lit(n_blocks[replica_col] - 1))
        ).alias(replica_col)
        df = df.select(bucket, replica, F.col("vector").alias("vector"))
        return repartition_for_parallelism(df, "part", "slice").groupBy("part", "slice")

    def count_matches(queries: pa.Table, corpus: pa.Table) -> pa.Table:
        corpus_matrix = normalize_rows(_to_scaled_matrix(corpus, n_dims)).T
        counts = [
            np.count_nonzero(
                normalize_rows(_to_scaled_matrix(batch, n_dims)) @ corpus_matrix
                >= settings.min_cosine
            )
            for batch in queries.to_batches(_CODE_BATCH_SIZE)
        ]
        return pa.table({"n": pa.array(counts, pa.int64())})

    tiles = group_by_tile(vectors.filter(is_query), "part", "slice").cogroup(
        group_by_tile(vectors, "slice", "part")
    )
    n_matches = (
        tiles.applyInArrow(count_matches, "n long").agg(F.sum("n")).first()[0] or 0
    )
    n_true = F.lit(n_matches - n_queries).cast("long")
    n_found = F.zeroifnull(F.sum("n_links"))
    recall = F.try_divide(n_found, n_true).alias("recall")
    return results.filter(is_query).agg(
        n_true.alias("n_true"), n_found.alias("n_found"), recall
    )
