"""A quality classifier over document statistics: kernel ridge regression with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a dot product. Training then needs
only the normal equations, which are aggregated per partition, so all labelled documents are used while the data
collected to the driver stays bounded. Aggregating by fold gives out-of-fold scores at no extra cost, and these are
used to select the ridge penalty and fit the calibration.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from tripmarts.llm.arrays import (
    UPPERCASE,
    DIGITS,
    LETTERS,
    NON_ASCII,
    PUNCTUATION,
    WHITE_SPACE,
    TextBuffer,
    list_array_to_matrix,
    matrix_to_list_array,
    make_byte_lookup,
    map_in_batches,
    mix64,
    offsets_to_segment_ids,
    unique_per_segment,
    segment_sums,
)
from tripmarts.llm.frames import normalize_binary_labels
from tripmarts.session import materialize

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "letterless_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_line_share",
)

_SYMBOLS = ~(LETTERS | NON_ASCII | DIGITS | PUNCTUATION | WHITE_SPACE)
_SHORT_WORD_BYTES = 3

_FOLDS = 5
_PENALTIES = (1e-3, 1e-2, 1e-1, 1.0, 10.0)
_CALIBRATION_BINS = 500
# Tree aggregation fan-in: the target number of partial sums merged per task.
_SUM_FAN_IN = 32


def _compute_text_statistics(strings: pa.Array) -> pa.ListArray:
    texts = TextBuffer.of(strings)
    lowercased = TextBuffer.of(pc.ascii_lower(strings))
    starts, ends = texts.runs(~WHITE_SPACE)
    word_hashes = lowercased.hashes(starts, ends)
    word_offsets = np.searchsorted(starts, texts.offsets)
    line_starts, line_ends = texts.runs(~make_byte_lookup(b"\r\n"))
    line_hashes = lowercased.hashes(line_starts, line_ends)
    line_offsets = np.searchsorted(line_starts, texts.offsets)
    prev_word_hashes = np.roll(word_hashes, 1) * (
        np.diff(offsets_to_segment_ids(word_offsets), prepend=-1) == 0
    )
    letter_cumsum = np.concatenate(
        [[0], np.cumsum((LETTERS | NON_ASCII)[texts.data], dtype=np.int32)]
    )

    def mean(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return segment_sums(values, offsets) / np.maximum(np.diff(offsets), 1)

    def duplicate_ratio(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(offsets - unique_per_segment(values, offsets)[1]) / np.maximum(
            np.diff(offsets), 1
        )

    sizes = [
        np.diff(word_offsets),
        mean(ends - starts, word_offsets),
        np.diff(word_offsets) / np.maximum(np.diff(line_offsets), 1),
    ]
    ratios = [
        *(
            mean(byte_class[texts.data], texts.offsets)
            for byte_class in (UPPERCASE, DIGITS, PUNCTUATION, _SYMBOLS)
        ),
        mean(ends - starts <= _SHORT_WORD_BYTES, word_offsets),
        mean(letter_cumsum[ends] == letter_cumsum[starts], word_offsets),
        mean(word_hashes == prev_word_hashes, word_offsets),
        duplicate_ratio(word_hashes, word_offsets),
        duplicate_ratio(word_hashes + mix64(prev_word_hashes), word_offsets),
        duplicate_ratio(line_hashes, line_offsets),
    ]
    # The square root transform spreads out small ratios, where most documents are concentrated.
    return matrix_to_list_array(np.stack([*np.log1p(sizes), *np.sqrt(ratios)], axis=1))


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add a ``statistics`` array with the ``STATISTICS`` of each full ``text``. Null or empty text yields zeros."""

    @arrow_udf("array<double>")
    def statistics_udf(strings: pa.Array) -> pa.Array:
        return map_in_batches(_compute_text_statistics, strings)

    return documents.withColumn(
        "statistics", statistics_udf(col("text").cast("string"))
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose dot products approximate a Gaussian kernel, plus a constant intercept term."""

    centre: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        projections = (statistics - self.centre) @ self.frequencies
        features = np.hstack([np.cos(projections), np.sin(projections)]) / np.sqrt(
            projections.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        # Round off floating-point noise, which depends on a row's position in the matrix product.
        return np.interp(
            self.features(statistics) @ self.weights, self.knots, self.probabilities
        ).round(9)


def fit_isotonic(positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit non-decreasing rates to ``positives / counts`` with the pool adjacent violators algorithm (PAVA)."""
    pools = []
    for n_positive, count in zip(positives.tolist(), counts.tolist()):
        pool = np.array([n_positive, count, 1.0])
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool += pools.pop()
        pools.append(pool)
    n_positive, counts, pool_sizes = np.transpose(pools)
    return np.repeat(n_positive / counts, pool_sizes.astype(int))


def _sample_fourier_features(
    train_df: DataFrame, n_frequencies: int, bandwidth: float, seed: int
) -> FourierFeatures:
    stat_cols = [col("statistics")[i] for i in range(len(STATISTICS))]
    mean, stddev = np.array(
        train_df.agg(
            array(*map(avg, stat_cols)), array(*map(stddev_pop, stat_cols))
        ).first()
    )
    scale = bandwidth * np.where(stddev > 1e-9, stddev, 1.0)
    return FourierFeatures(
        mean,
        np.random.default_rng(seed).normal(size=(len(stat_cols), n_frequencies))
        / scale[:, None],
    )


def _compute_gram_matrices(
    train_df: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute one Gram matrix per fold, with the label appended to the features as the last column."""
    n_cols = 2 * features.frequencies.shape[1] + 2

    def serialize_sums(sums: np.ndarray) -> dict:
        return {"sums": [sums.tobytes()]}

    def merge_partial_sums(table: pa.Table) -> np.ndarray:
        return sum(np.frombuffer(value.as_buffer()) for value in table["sums"])

    def sum_partition(batches):
        sums = np.zeros((_FOLDS, n_cols, n_cols))
        for batch in batches:
            design = np.column_stack(
                [
                    features(list_array_to_matrix(batch["statistics"])),
                    batch["label"].to_numpy(),
                ]
            )
            for fold in range(_FOLDS):
                fold_rows = design[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows.T @ fold_rows
        if sums.any():
            yield pa.record_batch(serialize_sums(sums))

    def sum_group(table: pa.Table) -> pa.Table:
        return pa.table(serialize_sums(merge_partial_sums(table)))

    partials_df = materialize(train_df.mapInArrow(sum_partition, "sums binary"))
    while (n_partials := partials_df.count()) > _SUM_FAN_IN:
        grouped_df = partials_df.withColumn(
            "group", pmod(xxhash64("sums"), lit(n_partials // _SUM_FAN_IN + 1))
        )
        partials_df = materialize(
            grouped_df.groupBy("group").applyInArrow(sum_group, "sums binary")
        )
    return merge_partial_sums(partials_df.toArrow()).reshape(_FOLDS, n_cols, n_cols)


def _solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        gram[:-1, :-1] + penalty * np.eye(len(gram) - 1), gram[:-1, -1]
    )


def _out_of_fold_weights(grams: np.ndarray, penalty: float) -> np.ndarray:
    return np.stack([_solve_ridge(grams.sum(axis=0) - gram, penalty) for gram in grams])


def _out_of_fold_error(grams: np.ndarray, penalty: float) -> float:
    residual_coefs = np.column_stack(
        [_out_of_fold_weights(grams, penalty), -np.ones(_FOLDS)]
    )
    return sum(coefs @ gram @ coefs for coefs, gram in zip(residual_coefs, grams))


def _calibrate(
    train_df: DataFrame, features: FourierFeatures, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration to binned out-of-fold ridge scores and return its knots and probabilities."""

    @arrow_udf("double")
    def ridge_score_udf(statistics: pa.Array, fold: pa.Array) -> pa.Array:
        return pa.array(
            (features(list_array_to_matrix(statistics)) * weights[fold.to_numpy()])
            .sum(axis=1)
            .clip(-1, 2)
        )

    bins = train_df.groupBy(
        F.round(ridge_score_udf("statistics", "fold") * _CALIBRATION_BINS).alias("bin")
    )
    bin_ids, positives, counts = np.transpose(
        sorted(bins.agg(F.sum("label"), F.count("*")).collect())
    )
    return bin_ids / _CALIBRATION_BINS, fit_isotonic(positives, counts)


def train_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    n_frequencies: int = 128,
    bandwidth: float = 4.0,
    seed: int = 0,
) -> QualityModel:
    """Train on all rows from ``with_statistics`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    ``bandwidth`` is the kernel width in standard deviations of the statistics. Rows are deduplicated, and conflicting
    labels resolve to 1. With no labels every text scores 0.5; with a single class every text scores that class's label.
    """
    train_df = (
        stats_df.select("doc_id", "statistics")
        .distinct()
        .join(normalize_binary_labels(labels, "quality"), "doc_id")
    )
    fold = pmod(xxhash64("statistics"), lit(_FOLDS))
    train_df = materialize(train_df.select("statistics", "label", fold.alias("fold")))
    if train_df.isEmpty():
        constant_features = FourierFeatures(
            np.zeros(len(STATISTICS)), np.zeros((len(STATISTICS), 1))
        )
        return QualityModel(
            constant_features, np.zeros(3), np.zeros(1), np.full(1, 0.5)
        )
    features = _sample_fourier_features(train_df, n_frequencies, bandwidth, seed)
    grams = _compute_gram_matrices(train_df, features)
    best_penalty = min(
        _PENALTIES, key=lambda penalty: _out_of_fold_error(grams, penalty)
    )
    calibration = _calibrate(
        train_df, features, _out_of_fold_weights(grams, best_penalty)
    )
    return QualityModel(
        features, _solve_ridge(grams.sum(axis=0), best_penalty), *calibration
    )


def score_quality(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, the probability of label 1, to the output of ``with_statistics`` without a shuffle.

    Null text is scored as an empty string, and long texts are not truncated. Rows are scored independently, so
    identical texts get the same score and empty input yields empty output. An existing ``quality_score`` column is
    overwritten; all other columns pass through unchanged, including nulls.
    """

    @arrow_udf("double")
    def score_udf(statistics: pa.Array) -> pa.Array:
        return pa.array(model.score(list_array_to_matrix(statistics)))

    return stats_df.withColumn("quality_score", score_udf("statistics"))
