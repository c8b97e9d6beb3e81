"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingles.

1. Documents with identical shingle sets are deduplicated into one node.
2. PartEnum signatures (``partenum.py``) are generated for every set. Sets that share a signature are linked to the
   first of them, the *pivot*. A set is a *candidate* if it shares as many signatures as it would with a similar set.
3. Each candidate is verified against the pivot it shares the most signatures with, in blocks of bounded size. This
   connects a cluster of near-duplicates in linear time, regardless of its size.
4. The candidates linked to the pivots of one component form a *candidate group* (the ``circle`` column), so every
   edge lies within some group. Members outside a group's largest component are verified against all of the group's
   blocks, so no edge between components is missed.

Similar pairs are never enumerated: each block returns only spanning edges.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tripmarts.llm.arrays import (
    to_struct_array,
    slice_by_bytes,
    factorize,
    map_in_batches,
)
from tripmarts.llm.components import connected_components, update_roots, with_roots
from tripmarts.llm.frames import (
    explode_range,
    salted_left_join,
    row_key,
    unique_column_name,
)
from tripmarts.llm.partenum import PartEnum
from tripmarts.llm.shingles import ShingleSets, find_spanning_edges
from tripmarts.operators.joins import prefilter_by_keys
from tripmarts.session import materialize

# Approximate maximum number of documents per block, no matter how short they are.
_BLOCK_DOCUMENTS = 512

# A set's role among the sets that share a signature within its batch.
_ALONE, _LEADS, _FOLLOWS = range(3)
_SIGNATURE_COLUMNS = ["signature", "handle", "role", "weight"]


def _build_set_profiles(
    documents: DataFrame, shingle_words: int, scheme: PartEnum
) -> DataFrame:
    """Compute each document's shingle set size, ``quorum`` and two-part fingerprint (``handle`` and ``check``)."""

    def profile_batch(strings: pa.Array) -> pa.Array:
        sets = ShingleSets.of(strings, shingle_words)
        fingerprints = {"handle": sets.handles(), "check": sets.checks()}
        return to_struct_array(
            n_shingles=sets.sizes, quorum=scheme.quorums(sets), **fingerprints
        )

    @arrow_udf("n_shingles long, quorum long, handle long, check long")
    def profile_udf(strings: pa.Array) -> pa.Array:
        return map_in_batches(profile_batch, strings)

    profiles = documents.select(
        "doc_id",
        row_key().alias("row_key"),
        octet_length("text").alias("n_bytes"),
        profile_udf("text").alias("set"),
    )
    return profiles.select("doc_id", "row_key", "n_bytes", "set.*")


def _deduplicate_sets(profiles: DataFrame, block_bytes: int) -> DataFrame:
    """Return one ``node`` per distinct non-empty set, with its ``first`` document and ``fill`` (fraction of a block)."""
    first_doc = F.min(
        struct(isnull("doc_id").alias("unnumbered"), "doc_id", "row_key", "n_bytes")
    )
    sets = (
        profiles.filter(col("n_shingles") > 0)
        .groupBy("handle", "check", "quorum")
        .agg(first_doc.alias("first"))
    )
    fill_ratio = least(
        greatest(col("first.n_bytes") / block_bytes, lit(1 / _BLOCK_DOCUMENTS)),
        lit(1.0),
    )
    return materialize(
        sets.withColumns({"node": monotonically_increasing_id(), "fill": fill_ratio})
    )


def _batch_signatures(sets: ShingleSets, scheme: PartEnum) -> Iterator[pa.RecordBatch]:
    """Yield each distinct ``signature`` in a batch with its lowest ``handle`` (the leader) and that set's ``role``.

    This limits skew: even a signature shared by most documents contributes only one row per batch to the shuffle.
    The other sets with that signature are followers. They get one row per leader and band, with their own handle in
    place of a signature and the signature count as ``weight``.
    """
    set_indices, signatures = scheme.signatures(sets)
    handles, ranks = np.unique(sets.handles(), return_inverse=True)
    (unique_signatures, bucket), set_ranks = factorize(signatures), ranks[set_indices]
    leaders = np.full(len(unique_signatures), len(handles))
    np.minimum.at(leaders, bucket, set_ranks)
    is_follower = set_ranks != leaders[bucket]
    roles = np.full(len(unique_signatures), _ALONE)
    roles[bucket[is_follower]] = _LEADS
    yield pa.record_batch(
        [unique_signatures, handles[leaders], roles, np.ones_like(roles)],
        _SIGNATURE_COLUMNS,
    )

    follower_pairs = np.stack(
        [
            handles[set_ranks[is_follower]] | signatures[is_follower] & 1,
            handles[leaders[bucket[is_follower]]],
        ]
    )
    follower_pairs, weights = np.unique(follower_pairs, axis=1, return_counts=True)
    yield pa.record_batch(
        [*follower_pairs, np.full_like(weights, _FOLLOWS), weights], _SIGNATURE_COLUMNS
    )


def _count_shared_signatures(
    documents: DataFrame, shingle_words: int, scheme: PartEnum
) -> DataFrame:
    """Count shared signatures in the ``even`` and ``odd`` bands, grouped by ``handle``, ``pivot`` and ``role``.

    A follower's pivot is its leader.
    """

    def generate_signatures(batches):
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                yield from _batch_signatures(
                    ShingleSets.of(batch["text"][rows], shingle_words), scheme
                )

    signatures = documents.select("text").mapInArrow(
        generate_signatures, ", ".join(f"{name} long" for name in _SIGNATURE_COLUMNS)
    )
    window = Window.partitionBy("signature")
    # Keep this a separate step: expressions selected alongside a window are computed first and widen its shuffle.
    signatures = signatures.withColumns(
        {"low": F.min("handle").over(window), "high": F.max("handle").over(window)}
    )
    is_follower = col("role") == _FOLLOWS
    band = col("signature").bitwiseAND(1)
    pivot_links = signatures.select(
        when(is_follower, col("signature") - band)
        .otherwise(col("handle"))
        .alias("handle"),
        when(is_follower, col("handle")).otherwise(col("low")).alias("pivot"),
        "role",
        (col("weight") * (1 - band)).alias("even"),
        (col("weight") * band).alias("odd"),
        ((col("role") != _ALONE) | (col("low") < col("high"))).alias("shared"),
    )
    return materialize(
        pivot_links.filter("shared")
        .groupBy("handle", "pivot", "role")
        .agg(*_band_totals())
    )


def _band_totals() -> list[Column]:
    return [F.sum(band).alias(band) for band in ("even", "odd")]


def _select_candidates(shared_counts: DataFrame, sets: DataFrame) -> DataFrame:
    totals = shared_counts.groupBy("handle").agg(*_band_totals()).join(sets, "handle")
    candidates = totals.filter(greatest("even", "odd") >= col("quorum"))
    return materialize(candidates.select("handle", "node", "fill", "first.row_key"))


def _join_candidate_texts(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    texts = documents.select(row_key().alias("row_key"), "text")
    texts = prefilter_by_keys(
        texts, candidates.select("row_key"), candidates.count()
    ).dropDuplicates(["row_key"])
    return materialize(texts.join(candidates, "row_key").select("node", "text"))


def _block_id(num_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), col(num_blocks_col))


def _build_pivot_tiles(shared_counts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Block candidates by the pivot they share the most signatures with, and add that pivot to each block."""
    best_pivot = max_by("pivot", struct(col("even") + col("odd"), "pivot")).alias(
        "pivot"
    )
    members = (
        shared_counts.filter(col("pivot") != col("handle"))
        .groupBy("handle")
        .agg(best_pivot)
        .join(candidates, "handle")
    )
    members = materialize(members)
    block_counts = members.groupBy("pivot").agg(ceil(F.sum("fill")).alias("blocks"))
    members = salted_left_join(members, block_counts, "pivot", spread_by="node").select(
        "pivot", _block_id("blocks"), "node"
    )
    pivots = block_counts.join(candidates, col("pivot") == col("handle")).select(
        "pivot", explode_range("blocks"), "node"
    )
    tiles = members.union(pivots).toDF("pivot", "block", "node")
    return tiles.select(
        xxhash64("pivot", "block").alias("tile"), "node", col("node").alias("root")
    )


def _build_candidate_groups(
    shared_counts: DataFrame, candidates: DataFrame, sets: DataFrame
) -> DataFrame:
    """Return each group's (``circle``) members: the candidates linked to its pivots directly or through a leader."""
    role = col("role")
    pivot_groups = sets.select(
        col("handle").alias("pivot"), col("root").alias("circle")
    )
    direct_members = materialize(
        salted_left_join(
            shared_counts.filter(role != _FOLLOWS),
            pivot_groups,
            "pivot",
            spread_by="handle",
        )
    )
    leaders = (
        direct_members.filter(role == _LEADS)
        .select("circle", col("handle").alias("pivot"))
        .distinct()
    )
    followers = (
        shared_counts.filter(role == _FOLLOWS)
        .join(candidates, "handle", "left_semi")
        .join(leaders, "pivot")
    )
    members = (
        direct_members.select("circle", "handle")
        .union(followers.select("circle", "handle"))
        .distinct()
    )
    candidate_roots = sets.join(candidates, "node", "left_semi").select(
        "handle", "node", "root", "fill"
    )
    return materialize(members.join(candidate_roots, "handle"))


def _with_largest_component(members: DataFrame) -> DataFrame:
    """Add each group's largest component (``core``) and the number of blocks inside and outside it.

    Groups with a single component are filtered out.
    """
    components = members.groupBy("circle", "root").agg(F.sum("fill").alias("fill"))
    group_stats = components.groupBy("circle").agg(
        max_by("root", struct("fill", "root")).alias("core"),
        ceil(F.max("fill")).alias("inner"),
        ceil(F.sum("fill") - F.max("fill")).alias("outer"),
    )
    return salted_left_join(
        members, materialize(group_stats), "circle", spread_by="node"
    ).filter(col("outer") > 0)


def _build_non_core_tiles(members: DataFrame) -> DataFrame:
    """Build the block pairs that compare a group's non-core members with all of its other members.

    Groups with the same core are merged so that a large component is not replicated for each of them.
    """
    merged = (
        _with_largest_component(members)
        .select(col("core").alias("circle"), "node", "root", "fill")
        .distinct()
    )
    members = _with_largest_component(materialize(merged))
    in_core = col("root") == col("core")
    own_block = when(in_core, col("outer") + _block_id("inner")).otherwise(
        _block_id("outer")
    )
    num_paired_blocks = when(in_core, col("outer")).otherwise(
        col("outer") + col("inner")
    )
    block_pairs = members.withColumns(
        {"own": own_block, "other": explode_range(num_paired_blocks)}
    )
    tile_id = xxhash64("circle", least("own", "other"), greatest("own", "other"))
    return block_pairs.filter(col("own") != col("other")).select(
        tile_id.alias("tile"), "node", "root"
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return edges between component roots that connect all similar sets in each ``tile``."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        # Sort so that edges fan out from the lowest root regardless of the input row order.
        tile = tile.sort_by([("root", "ascending"), ("node", "ascending")])
        roots = tile["root"].to_numpy()
        edges = find_spanning_edges(
            ShingleSets.of(tile["text"].combine_chunks(), shingle_words),
            roots,
            threshold,
        )
        return pa.table({"a": roots[edges[:, 0]], "b": roots[edges[:, 1]]})

    return (
        tiles.join(texts, "node")
        .groupBy("tile")
        .applyInArrow(find_tile_edges, "a long, b long")
    )


def similarity_classes(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with Jaccard similarity of at least ``threshold``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its distinct
    sequences of ``shingle_words`` words, or a single shingle of all its words if it has fewer. Shingles are compared
    by 64-bit hashes. Each task verifies about twice ``block_bytes`` of text at a time; this does not affect the result.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component),
    ``kept`` (whether it is the component's first document) and ``row_key``.

    A text that is null or has no words has an empty set and forms its own component. Long texts are not truncated,
    and the threshold is inclusive. Rows with a null or duplicate id are compared by their own text; null ids sort
    last in a component, and rows with the same id and text get the same result. Other columns are ignored, and
    empty input returns an empty result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the threshold must be above 0 and at most 1."
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    documents = documents.select("doc_id", col("text").cast("string"))
    profiles = materialize(
        _build_set_profiles(documents, shingle_words, PartEnum(exact_threshold))
    )
    sets = _deduplicate_sets(profiles, block_bytes)
    shared_counts = _count_shared_signatures(
        documents, shingle_words, PartEnum(exact_threshold)
    )
    candidates = _select_candidates(shared_counts, sets)
    texts = _join_candidate_texts(candidates, documents)

    sets = materialize(
        with_roots(
            sets,
            _verify_candidates(
                _build_pivot_tiles(shared_counts, candidates),
                texts,
                shingle_words,
                exact_threshold,
            ),
        )
    )
    remaining_edges = _verify_candidates(
        _build_non_core_tiles(_build_candidate_groups(shared_counts, candidates, sets)),
        texts,
        shingle_words,
        exact_threshold,
    )
    sets = materialize(update_roots(sets, connected_components(remaining_edges)))

    components = salted_left_join(
        sets,
        sets.groupBy("root").agg(F.min("first").alias("head")),
        "root",
        spread_by="node",
    )
    clustered_docs = salted_left_join(
        profiles,
        components.select("handle", "check", "head"),
        "handle",
        "check",
        spread_by="row_key",
    )
    return clustered_docs.select(
        "doc_id",
        "n_shingles",
        coalesce("head.doc_id", "doc_id").alias("component_id"),
        (coalesce("head.row_key", "row_key") == col("row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one copy of the first document in each ``similarity_classes`` component, preserving all columns."""
    key_col = unique_column_name(documents, "row_key")
    canonical_keys = (
        similarity_classes(documents, shingle_words, threshold)
        .filter("kept")
        .select(col("row_key").alias(key_col))
    )
    deduplicated = documents.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return deduplicated.join(canonical_keys.distinct(), key_col, "left_semi").drop(
        key_col
    )
