"""Language identification using prediction by partial matching, or PPM (Cleary and Witten, 1984; Teahan, 2000).

Each language is modeled as a tree of byte contexts with next-byte counts. A byte is encoded in the longest context
in which it was observed, after an escape from each longer one. The counts are not updated during scoring, and the
predicted language is the one that encodes the text in the fewest bits. Escapes use method C with full exclusion, so
the lengths are those of a complete code.

Counts are never pruned. Trees that fit in memory are sent to every task; larger ones stay in a DataFrame and are
joined.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    isnotnull,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    xxhash64,
)

from tripmarts.llm.arrays import (
    TextBuffer,
    matrix_to_list_array,
    to_struct_array,
    slice_by_bytes,
    factorize,
    find_in_sorted,
    map_in_batches,
    offsets_to_segment_ids,
    segment_sums,
)
from tripmarts.llm.frames import (
    salted_left_join,
    top_rows,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from tripmarts.session import checkpoint, materialize

UNDETERMINED = "und"

# Start-of-text padding byte. It never occurs in UTF-8.
_START = 0xFF
_MAX_ORDER = 6
# Number of code lengths (one per n-gram and language) that a task computes at a time from the counts table.
_CODES_PER_BLOCK = 20_000
_VERDICT = "lang_pred string, lang_score double, bits_per_byte double"


def _pack_ngrams(texts: TextBuffer, order: int) -> np.ndarray:
    """Pack each byte and the ``order`` bytes before it into a big-endian integer, with the current byte lowest."""
    padded = np.insert(texts.data, np.repeat(texts.offsets[:-1], order), _START)
    padded = np.concatenate([np.full(7, _START, np.uint8), padded])
    windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=1)
    return _truncate_ngrams(windows[padded[7:] != _START], order)


def _truncate_ngrams(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & ((1 << 8 * (order + 1)) - 1)


def _explode_suffixes(order: int) -> Column:
    """Explode ``gram`` into one row per ``depth`` up to ``order``, truncating its context to that depth."""
    suffixes = (
        col("gram").bitwiseAND((1 << 8 * (depth + 1)) - 1) for depth in range(order + 1)
    )
    return posexplode(array(*suffixes)).alias("depth", "gram")


@dataclass(frozen=True)
class ContextLevel:
    """Statistics for all contexts of one length.

    For each context, ``totals`` is the sum of its counts, ``kinds`` is the number of distinct next bytes, and ``mass``
    is the total count of those bytes in the next shorter context, which is excluded after an escape.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    mass: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    levels: list[ContextLevel]

    @classmethod
    def of(cls, nodes: pa.Table, order: int) -> Self:
        levels = []
        for depth in range(order + 1):
            rows = nodes.filter(pc.field("depth") == depth).sort_by("gram")
            ngrams = rows["gram"].to_numpy()
            counts = rows["count"].to_numpy()
            contexts, starts = np.unique(ngrams >> 8, return_index=True)
            offsets = np.append(starts, len(ngrams))
            suffix_counts = (
                levels[-1].counts[
                    find_in_sorted(
                        levels[-1].grams, _truncate_ngrams(ngrams, depth - 1)
                    )
                ]
                if depth
                else counts
            )
            totals = segment_sums(counts, offsets)
            mass = segment_sums(suffix_counts, offsets)
            levels.append(
                ContextLevel(ngrams, counts, contexts, totals, np.diff(offsets), mass)
            )
        return cls(levels)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each n-gram."""
        probability = np.ones(len(ngrams))
        pending = np.ones(len(ngrams), bool)
        excluded_mass, num_excluded = np.zeros((2, len(ngrams)), np.int64)
        for depth, level in reversed(list(enumerate(self.levels))):
            rows = np.flatnonzero(pending)
            context = find_in_sorted(
                level.contexts, _truncate_ngrams(ngrams[rows], depth) >> 8
            )
            rows = rows[context >= 0]
            context = context[context >= 0]
            num_symbols = level.kinds[context] - num_excluded[rows]
            denominator = level.totals[context] - excluded_mass[rows] + num_symbols
            node = find_in_sorted(level.grams, _truncate_ngrams(ngrams[rows], depth))
            # Escaping from a context whose bytes are all excluded costs zero bits.
            probability[rows] *= np.where(
                node >= 0, level.counts[node], np.maximum(num_symbols, 1)
            ) / np.maximum(denominator, 1)
            pending[rows] = node < 0
            excluded_mass[rows], num_excluded[rows] = (
                level.mass[context],
                level.kinds[context],
            )
        probability[pending] /= 256 - num_excluded[pending]
        return -np.log2(probability)


def _build_context_trees(
    nodes: pa.Table, languages: list[str], order: int
) -> dict[str, ContextTree]:
    return {
        language: ContextTree.of(nodes.filter(pc.field("lang") == language), order)
        for language in languages
    }


def _predict_from_code_lengths(
    strings: pa.Array, languages: list[str], bits: np.ndarray
) -> pa.StructArray:
    """Predict each text's language from a (texts x languages) matrix of code lengths."""
    min_bits = bits.min(axis=1)
    has_letter = (
        pc.match_substring_regex(strings, r"\p{L}")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    is_identifiable = has_letter & bool(languages)
    return to_struct_array(
        lang_pred=pa.array([UNDETERMINED, *languages]).take(
            np.where(is_identifiable, bits.argmin(axis=1) + 1, 0)
        ),
        lang_score=is_identifiable / np.exp2(min_bits[:, None] - bits).sum(axis=1),
        bits_per_byte=pa.array(
            min_bits / np.maximum(pc.binary_length(strings).fill_null(0).to_numpy(), 1),
            mask=~is_identifiable,
        ),
    )


def _compute_code_lengths(
    ngrams: DataFrame, nodes: DataFrame, languages: list[str], order: int
) -> DataFrame:
    """Compute the code length (``bits``) of each distinct ``gram`` in each language.

    N-grams are hash-partitioned into blocks. Each block is cogrouped with all counts for the contexts of its n-grams,
    which are the only counts it needs.
    """

    def score_block(block_ngrams: pa.Table, block_nodes: pa.Table) -> pa.Table:
        ngram_values = block_ngrams["gram"].to_numpy()
        bits = [
            tree.bits(ngram_values)
            for tree in _build_context_trees(block_nodes, languages, order).values()
        ]
        return pa.table(
            {"gram": ngram_values, "bits": matrix_to_list_array(np.stack(bits, 1))}
        )

    ngrams = materialize(ngrams.select("gram").distinct())
    context = shiftright("gram", 8).alias("context")
    num_blocks = ngrams.count() * len(languages) // _CODES_PER_BLOCK + 1
    ngrams = ngrams.withColumn(
        "block", pmod(xxhash64(shiftright("gram", 8)), lit(num_blocks))
    )
    required_contexts = materialize(
        ngrams.select("block", _explode_suffixes(order))
        .select("block", "depth", context)
        .distinct()
    )
    required_nodes = (
        nodes.select("*", context)
        .join(required_contexts, ["depth", "context"])
        .drop("context")
    )
    cogrouped = ngrams.groupBy("block").cogroup(required_nodes.groupBy("block"))
    return materialize(
        cogrouped.applyInArrow(score_block, "gram long, bits array<double>")
    )


@dataclass(frozen=True)
class InMemoryLanguageModel:
    """Language model that holds all counts in memory and scores texts without a shuffle."""

    order: int
    trees: dict[str, ContextTree]

    @property
    def languages(self) -> list[str]:
        return list(self.trees)

    def code_lengths(self, texts: TextBuffer) -> np.ndarray:
        """Return a (texts x languages) matrix of code lengths in bits."""
        unique_ngrams, inverse = factorize(_pack_ngrams(texts, self.order))
        return np.stack(
            [
                segment_sums(tree.bits(unique_ngrams)[inverse], texts.offsets)
                for tree in self.trees.values()
            ],
            1,
        )

    def usual_bits_per_byte(self) -> dict[str, float]:
        """Return each language's mean bits per byte on its own training texts."""
        mean_bits = {}
        for language, tree in self.trees.items():
            deepest_level = tree.levels[-1]
            mean_bits[language] = float(
                np.average(tree.bits(deepest_level.grams), weights=deepest_level.counts)
            )
        return mean_bits

    def identify(self, strings: pa.Array) -> pa.StructArray:
        bits = (
            self.code_lengths(TextBuffer.of(strings))
            if self.trees
            else np.zeros((len(strings), 1))
        )
        return _predict_from_code_lengths(strings, self.languages, bits)

    def with_verdicts(self, documents: DataFrame) -> DataFrame:
        @arrow_udf(_VERDICT)
        def identify_udf(strings: pa.Array) -> pa.Array:
            return map_in_batches(self.identify, strings)

        return with_struct_fields(documents, identify_udf(sanitize_text()))


@dataclass(frozen=True)
class FrequentGrams:
    """Lookup table of sorted ``grams`` and their exact code lengths, ``bits`` (n-grams x languages)."""

    grams: np.ndarray
    bits: np.ndarray

    def code_lengths(self, texts: TextBuffer, order: int) -> np.ndarray:
        """Return a (texts x languages) matrix of code lengths, counting only the n-grams in this table."""
        unique_ngrams, inverse = factorize(_pack_ngrams(texts, order))
        lookup_indices = find_in_sorted(self.grams, unique_ngrams)[inverse]
        return np.stack(
            [
                segment_sums(np.append(bits, 0)[lookup_indices], texts.offsets)
                for bits in self.bits.T
            ],
            1,
        )

    def others(
        self, texts: TextBuffer, order: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, n-gram, count) arrays for the n-grams missing from this table."""
        unique_ngrams, inverse = factorize(_pack_ngrams(texts, order))
        is_missing = (find_in_sorted(self.grams, unique_ngrams) < 0)[inverse]
        pairs, counts = np.unique(
            offsets_to_segment_ids(texts.offsets)[is_missing] << 32
            | inverse[is_missing],
            return_counts=True,
        )
        return pairs >> 32, unique_ngrams[pairs & 0xFFFFFFFF], counts


@dataclass(frozen=True)
class DistributedLanguageModel:
    """Language model that holds all counts in the ``nodes`` DataFrame.

    The ``frequent`` n-grams are scored locally in each task, and the rest through a join.
    """

    order: int
    languages: list[str]
    nodes: DataFrame
    frequent: FrequentGrams

    @classmethod
    def of(cls, nodes: DataFrame, order: int, max_codes: int) -> Self:
        languages = sorted(
            row.lang for row in nodes.select("lang").distinct().collect()
        )
        totals = (
            nodes.filter(col("depth") == order)
            .groupBy("gram")
            .agg(F.sum("count").alias("count"))
        )
        top_ngrams = top_rows(totals, max_codes // len(languages), "count", "gram")
        code_lengths = (
            _compute_code_lengths(top_ngrams, nodes, languages, order)
            .toArrow()
            .sort_by("gram")
        )
        bits = (
            pc.list_flatten(code_lengths["bits"]).to_numpy().reshape(-1, len(languages))
        )
        return cls(
            order,
            languages,
            nodes,
            FrequentGrams(code_lengths["gram"].to_numpy(), bits),
        )

    def usual_bits_per_byte(self) -> dict[str, float]:
        """Return each language's mean bits per byte on its own training texts."""
        leaf_nodes = self.nodes.filter(col("depth") == self.order)
        scored = leaf_nodes.join(
            _compute_code_lengths(leaf_nodes, self.nodes, self.languages, self.order),
            "gram",
        )
        bits = map_from_arrays(lit(self.languages), "bits")[col("lang")]
        return dict(
            scored.groupBy("lang")
            .agg(F.sum(col("count") * bits) / F.sum("count"))
            .collect()
        )

    def _other_bits(self, texts: DataFrame) -> DataFrame:
        """Sum the per-language ``bits`` of infrequent n-grams by text ``key``, omitting texts that have none."""
        order, frequent = self.order, self.frequent

        def count_infrequent_ngrams(batches):
            for batch in batches:
                for rows in slice_by_bytes(batch["text"]):
                    text_indices, ngrams, counts = frequent.others(
                        TextBuffer.of(batch["text"][rows]), order
                    )
                    yield pa.record_batch(
                        {
                            "key": batch["key"][rows].take(text_indices),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

        infrequent = materialize(
            texts.mapInArrow(count_infrequent_ngrams, "key long, gram long, count long")
        )
        scored = salted_left_join(
            infrequent,
            _compute_code_lengths(infrequent, self.nodes, self.languages, order),
            "gram",
            spread_by="key",
        )
        sums = (
            F.sum(col("count") * col("bits")[index])
            for index in range(len(self.languages))
        )
        return scored.groupBy("key").agg(array(*sums).alias("bits"))

    def with_verdicts(self, documents: DataFrame) -> DataFrame:
        order = self.order
        languages = self.languages
        frequent = self.frequent

        @arrow_udf(_VERDICT)
        def identify_udf(strings: pa.Array, other_bits: pa.Array) -> pa.Array:
            bits = (
                pc.list_flatten(other_bits)
                .to_numpy()
                .reshape(-1, len(languages))
                .copy()
            )
            for rows in slice_by_bytes(strings):
                bits[rows] += frequent.code_lengths(TextBuffer.of(strings[rows]), order)
            return _predict_from_code_lengths(strings, languages, bits)

        key_col = unique_column_name(documents, "key")
        bits_col = unique_column_name(documents, "bits")
        keyed_docs = checkpoint(
            documents.withColumn(key_col, monotonically_increasing_id())
        )
        infrequent_bits = self._other_bits(
            keyed_docs.select(col(key_col).alias("key"), sanitize_text().alias("text"))
        ).toDF(key_col, bits_col)
        prediction = identify_udf(
            sanitize_text(), coalesce(bits_col, array_repeat(lit(0.0), len(languages)))
        )
        return with_struct_fields(
            keyed_docs.join(materialize(infrequent_bits), key_col, "left"), prediction
        ).drop(key_col, bits_col)


def train_language_model(
    documents: DataFrame, order: int = 3, max_nodes: int = 1_000_000
) -> InMemoryLanguageModel | DistributedLanguageModel:
    """Train a model by counting contexts of up to ``order`` bytes in the full ``text`` of each row with a ``lang``.

    If there are at most ``max_nodes`` counts in total, they are collected to the driver. Otherwise they stay in a
    DataFrame and only ``max_nodes`` code lengths for the most frequent n-grams are collected, which is slower but
    gives the same scores. Rows with a null language or no text are ignored; duplicate rows are counted each time.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {_MAX_ORDER}.")

    def count_ngrams(batches):
        for batch in batches:
            for language in batch["lang"].unique():
                strings = batch["text"].filter(pc.equal(batch["lang"], language))
                for rows in slice_by_bytes(strings):
                    ngrams, counts = pc.value_counts(
                        _pack_ngrams(TextBuffer.of(strings[rows]), order)
                    ).flatten()
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    labelled = documents.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).filter(isnotnull("lang"))
    total_count = F.sum("count").alias("count")
    ngram_counts = (
        labelled.mapInArrow(count_ngrams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(total_count)
    )
    nodes = ngram_counts.select("lang", _explode_suffixes(order), "count")
    nodes = checkpoint(nodes.groupBy("lang", "depth", "gram").agg(total_count))

    if nodes.count() > max_nodes:
        return DistributedLanguageModel.of(nodes, order, max_nodes)
    collected = nodes.toArrow()
    return InMemoryLanguageModel(
        order,
        _build_context_trees(
            collected, sorted(collected["lang"].unique().to_pylist()), order
        ),
    )


def identify_languages(
    documents: DataFrame, model: InMemoryLanguageModel | DistributedLanguageModel
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``bits_per_byte`` columns, based only on the full ``text``.

    The score is the posterior probability of the predicted language under a uniform prior; ties are broken
    alphabetically. A high ``bits_per_byte`` indicates that the text is in none of the model's languages.

    Texts that are null or contain no letters get ``und`` with score 0 and null bits, as do all texts if the model
    has no languages. Rows are scored independently, including duplicates, and empty input returns an empty result.
    Other columns pass through unchanged, including nulls, unless their names collide with the three new columns.
    """
    return model.with_verdicts(documents)
