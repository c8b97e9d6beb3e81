"""Near-duplicate embedding detection using multiprobe cross-polytope LSH (Andoni et al., 2015).

Each vector is rotated by three rounds of random sign flips and fast Hadamard transforms, then hashed to its nearest
axis. In each hash table it has a *home* bucket and also probes the buckets of the next nearest axes. Two vectors are
a candidate pair if one probes the other's home bucket, and match only if their exact cosine similarity meets the
threshold.

Exact duplicates are first collapsed into one node. Candidates are verified in tiles (block pairs) of bounded size,
and each pair is counted only in the first bucket where it collides. This lets a tile emit one row per vector instead
of one per pair.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    exists,
    first,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tripmarts.functions.columns import null_as_false, or_zero
from tripmarts.llm.arrays import list_array_to_matrix, matrix_to_list_array
from tripmarts.llm.components import with_roots
from tripmarts.llm.frames import explode_range, fingerprint, salted_left_join
from tripmarts.session import checkpoint, materialize

_ROTATIONS = 3
_MIN_WIDTH = 64
_PROBES_PER_HASH = 3
# Hash functions are added to a table until a home bucket averages at most this many unrelated vectors.
_BUCKET_LOAD = 64
_TRIAL_PAIRS = 2000
# A bucket code stores the axes in this many low bits, and the table index in the bits above them.
_AXIS_BITS = 52


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    width, step = len(columns), 1
    while step < width:
        halves = columns.reshape(width // (2 * step), 2, -1)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
        step *= 2
    return columns.reshape(width, -1) / math.sqrt(width)


def _padded_width(dimensions: int) -> int:
    return max(_MIN_WIDTH, 1 << (dimensions - 1).bit_length())


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two so squares cannot overflow. Cosine similarity is unchanged."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Multiprobe cross-polytope hash family. ``signs`` has shape (tables, hashes, rotations, width)."""

    signs: np.ndarray
    probes: int

    @classmethod
    def tuned(
        cls, width: int, num_vectors: int, threshold: float, recall: float, seed: int
    ) -> Self:
        """Build a hash family with enough tables to find a pair exactly at ``threshold`` with probability ``recall``."""
        rng = np.random.default_rng(seed)
        num_hashes = max(1, math.ceil(math.log(num_vectors / _BUCKET_LOAD, 2 * width)))

        def sample_lsh(num_tables: int) -> Self:
            return cls(
                rng.choice([-1.0, 1.0], (num_tables, num_hashes, _ROTATIONS, width)),
                _PROBES_PER_HASH * num_hashes,
            )

        # After rotation, collision probability depends only on the angle, so random pairs estimate per-table recall.
        base, orthogonal = np.linalg.qr(
            rng.normal(size=(_TRIAL_PAIRS, width, 2))
        ).Q.transpose(2, 0, 1)
        trial_lsh = sample_lsh(1)
        left = trial_lsh.buckets(base)
        right = trial_lsh.buckets(
            threshold * base + math.sqrt(1 - threshold**2) * orthogonal
        )
        miss_rate = np.clip(
            np.mean(_find_collision_bucket(left[:, 0], right[:, 0]) < 0), 0.01, 0.99
        )
        return sample_lsh(math.ceil(math.log(1 - recall, miss_rate)))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket codes with shape (vectors, tables, probes). The first probe is the home bucket."""
        columns = np.zeros((self.signs.shape[-1], len(vectors)))
        columns[: vectors.shape[1]] = _rescale_vectors(vectors).T
        codes = [
            self._probe(columns, signs) | table_idx << _AXIS_BITS
            for table_idx, signs in enumerate(self.signs)
        ]
        return np.stack(codes, axis=1)

    def _probe(self, columns: np.ndarray, table_signs: np.ndarray) -> np.ndarray:
        """Return the lowest-cost bucket codes for each vector in one table.

        A code combines one axis per hash function. Its cost is the sum of squared gaps to the nearest axes.
        """
        num_vectors = columns.shape[1]
        codes = np.zeros((num_vectors, 1), np.int64)
        costs = np.zeros((num_vectors, 1))
        for rotations in table_signs:
            rotated = columns
            for signs in rotations:
                rotated = hadamard_transform(rotated * signs[:, None])
            axes = np.argsort(-np.abs(rotated.T), axis=1, kind="stable")[
                :, : self.probes
            ]
            values = np.take_along_axis(rotated.T, axes, axis=1)
            gaps = np.abs(values[:, :1]) - np.abs(values)
            codes = (
                codes[:, :, None] * 2 * len(columns)
                + (2 * axes + (values < 0))[:, None, :]
            ).reshape(num_vectors, -1)
            costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(num_vectors, -1)
            best_idx = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            codes = np.take_along_axis(codes, best_idx, axis=1)
            costs = np.take_along_axis(costs, best_idx, axis=1)
        return codes


def _find_collision_bucket(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each pair of probe rows in one table, return the highest home bucket the other vector probes, or -1."""
    left_collision = np.where((right == left[:, :1]).any(axis=1), left[:, 0], -1)
    return np.maximum(
        left_collision, np.where((left == right[:, :1]).any(axis=1), right[:, 0], -1)
    )


def _label_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    labels = np.arange(count)
    while (labels[left] != labels[right]).any():
        min_labels = np.minimum(labels[left], labels[right])
        np.minimum.at(labels, np.maximum(labels[left], labels[right]), min_labels)
        labels = labels[labels]
    return labels


def _with_lsh_hashes(
    nodes: DataFrame, lsh_by_width: dict[int, CrossPolytopeLSH]
) -> DataFrame:
    def hash_vectors(batches):
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"])
            for length in lengths.unique().to_pylist():
                rows = batch.filter(pc.equal(lengths, length))
                lsh = lsh_by_width[_padded_width(length)]
                buckets = lsh.buckets(list_array_to_matrix(rows["embedding"])).reshape(
                    len(rows), -1
                )
                probe_counts = pa.repeat(lsh.probes, len(rows))
                yield rows.append_column(
                    "buckets", matrix_to_list_array(buckets)
                ).append_column("probes", probe_counts)

    nodes = nodes.select("node", "scope", "copies", "embedding")
    hash_columns = {
        "buckets": lit(None).cast("array<long>"),
        "probes": lit(None).cast("long"),
    }
    return materialize(
        nodes.mapInArrow(hash_vectors, nodes.withColumns(hash_columns).schema)
    )


def _build_tiles(hashed_nodes: DataFrame, block_vectors: int) -> DataFrame:
    """Split buckets into blocks and assign each node to every block pair (tile) that includes its block.

    Only buckets that have multiple members and are the home bucket of at least one node are tiled.
    """
    probes = hashed_nodes.select(
        "node", "scope", "probes", posexplode("buckets").alias("place", "bucket")
    )
    probes = probes.select(
        "node", "scope", "bucket", (col("place") % col("probes") == 0).alias("home")
    )
    bucket_stats = probes.groupBy("scope", "bucket").agg(
        F.count("*").alias("members"), bool_or("home").alias("lived_in")
    )
    candidate_buckets = bucket_stats.filter(col("lived_in") & (col("members") > 1))
    block_counts = candidate_buckets.select(
        "scope", "bucket", ceil(col("members") / block_vectors).alias("blocks")
    )
    members = salted_left_join(
        probes, block_counts, "scope", "bucket", spread_by="node"
    ).filter(isnotnull("blocks"))
    block_id = pmod(xxhash64("node"), col("blocks"))
    block_pairs = members.withColumn("other", explode_range("blocks"))
    tile_keys = least(block_id, "other").alias("low"), greatest(
        block_id, "other"
    ).alias("high")
    return block_pairs.select("node", "bucket", block_id.alias("block"), *tile_keys)


def _verify_candidates(
    tiles: DataFrame, hashed_nodes: DataFrame, threshold: float
) -> DataFrame:
    """Verify candidate pairs by exact cosine similarity.

    Returns one row per tile and matched ``node``, with its number of matching vectors (``partners``) and the smallest
    node in its connected component within the tile (``anchor``).
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes, copies, block_ids = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        bucket, low, high, num_probes = (
            tile[name][0].as_py() for name in ("bucket", "low", "high", "probes")
        )
        vectors = _rescale_vectors(list_array_to_matrix(tile["embedding"]))
        norms = np.linalg.norm(vectors, axis=1)
        rows = np.flatnonzero(block_ids == low)
        columns = np.flatnonzero(block_ids == high)
        is_similar = (
            vectors[rows] @ vectors[columns].T / np.outer(norms[rows], norms[columns])
            >= threshold
        )
        left, right = np.nonzero(np.triu(is_similar, 1) if low == high else is_similar)
        left, right = rows[left], columns[right]

        buckets = list_array_to_matrix(tile["buckets"]).reshape(
            len(nodes), -1, num_probes
        )
        tile_table_idx = bucket >> _AXIS_BITS
        for table_idx in range(tile_table_idx + 1):
            keep_mask = _find_collision_bucket(
                buckets[left, table_idx], buckets[right, table_idx]
            ) == (bucket if table_idx == tile_table_idx else -1)
            left, right = left[keep_mask], right[keep_mask]

        match_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
            right, copies[left], len(nodes)
        )
        local_roots = nodes[_label_components(len(nodes), left, right)]
        return pa.table(
            {
                "node": nodes,
                "partners": match_counts.astype(np.int64),
                "anchor": local_roots,
            }
        ).filter(match_counts > 0)

    grouped_tiles = tiles.join(hashed_nodes, "node").groupBy(
        "scope", "bucket", "low", "high"
    )
    return materialize(
        grouped_tiles.applyInArrow(verify_tile, "node long, partners long, anchor long")
    )


def deduplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    recall: float = 0.999,
    block_vectors: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows into connected components of near-duplicate embeddings.

    Two rows match if the cosine similarity of their ``embedding`` values, in double precision, is at least
    ``threshold``. If ``within`` is set, only rows with equal values in that column are compared. Pairs below the
    threshold never match; pairs at the threshold are found with probability ``recall``, and more similar pairs with
    higher probability. A task compares two blocks of about ``block_vectors`` vectors at a time; the block size does
    not affect the result.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows it matches directly),
    ``component_id`` (the smallest id in its component) and ``kept`` (whether ``vec_id`` equals ``component_id``).

    A vector has no matches if it is null, empty or all zeros, contains a null or non-finite element, or has a null
    ``within`` value. Vectors of different lengths never match. Duplicate rows match each other. A row with a null id
    is matched normally, but is kept only if its component has no non-null id. Other columns are ignored, and empty
    input produces an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the recall between 0 and 1."
        )
    group_key = col(within) if within else lit(0)
    is_finite = forall(
        "embedding", lambda value: null_as_false(F.abs(value) < math.inf)
    )
    is_valid = (
        group_key.isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    keyed_rows = embeddings.select(
        "vec_id",
        "embedding",
        struct(group_key.alias("group"), F.size("embedding").alias("length")).alias(
            "scope"
        ),
        when(is_valid, fingerprint(group_key, "embedding")).alias("key"),
    )
    nodes = (
        keyed_rows.filter(isnotnull("key"))
        .groupBy("key")
        .agg(
            first("scope").alias("scope"),
            first("embedding").alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
    )
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))

    max_scope_sizes = (
        nodes.groupBy("scope")
        .count()
        .groupBy("scope.length")
        .agg(F.max("count"))
        .collect()
    )
    max_size_by_width = dict(
        sorted((_padded_width(length), size) for length, size in max_scope_sizes)
    )
    lsh_by_width = {
        width: CrossPolytopeLSH.tuned(width, count, threshold, recall, seed)
        for width, count in max_size_by_width.items()
    }
    hashed_nodes = _with_lsh_hashes(nodes, lsh_by_width)
    matches = _verify_candidates(
        _build_tiles(hashed_nodes, block_vectors), hashed_nodes, threshold
    )

    edges = matches.select(col("node").alias("a"), col("anchor").alias("b"))
    match_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    nodes = checkpoint(
        with_roots(nodes.drop("scope", "embedding"), edges).join(
            match_counts, "node", "left"
        )
    )
    nodes = salted_left_join(
        nodes,
        nodes.groupBy("root").agg(F.min("first_id").alias("lowest")),
        "root",
        spread_by="node",
    )
    results = nodes.select(
        "key", (col("copies") - 1 + or_zero("partners")).alias("n_links"), "lowest"
    )
    component_id = coalesce("lowest", "vec_id")
    return salted_left_join(
        keyed_rows.select("vec_id", "key"), results, "key", spread_by="vec_id"
    ).select(
        "vec_id",
        or_zero("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
