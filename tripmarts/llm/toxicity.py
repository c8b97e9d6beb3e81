"""Toxicity detection with multiple-instance learning: labels are per document, but the model scores sentences.

A document is a bag of sentences and is toxic if any of them is. Sentence probabilities are combined with noisy-OR,
1 - (1 - leak) * prod(1 - p), and trained through that formula on document labels. Once one sentence explains a toxic
label, the other sentences are explained away, which lets the model locate the toxic ones.

A sentence's probability is logistic in the weights of its *cues*: whole words and word prefixes, which generalize
to other forms of a word. The probability is zero without any cue, so length alone never makes a document toxic.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, sqrt, try_divide

from tripmarts.llm.arrays import (
    DIGITS,
    LEADING_BYTE_MASKS,
    LETTERS,
    NON_ASCII,
    WHITE_SPACE,
    TextBuffer,
    to_list_array,
    list_array_to_matrix,
    matrix_to_list_array,
    to_struct_array,
    slice_by_bytes,
    make_byte_lookup,
    factorize,
    find_in_sorted,
    map_in_batches,
    sizes_to_offsets,
    offsets_to_segment_ids,
    unique_per_segment,
    segment_sums,
)
from tripmarts.llm.frames import (
    normalize_binary_labels,
    fingerprint,
    top_rows,
    sanitize_text,
    with_struct_fields,
)
from tripmarts.session import materialize

_SENTENCE_ENDS = make_byte_lookup(b".!?")
_WORD_BYTES = LETTERS | DIGITS | NON_ASCII
_OTHER_SEPARATORS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_STEM_BYTES = (4, 5, 6, 7, 8)

# Intercept of the sentence-level model, in log-odds.
_BIAS = -2.0
# Cue selection thresholds: the number of toxic documents containing the feature, the z-score of that count, and
# the ratio of the feature's document frequency in the toxic class to that in the clean class.
_MIN_TOXIC_DOCUMENTS = 2
_MIN_EVIDENCE = 3.5
_MIN_LIFT = 3.0
_STEPS, _STEP_SIZE = 300, 0.15
# Maximum number of tasks in distributed training. Each task returns one partial gradient per step.
_SUM_FAN_IN = 32


def _split_sentences(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into sentences losslessly, returning the flattened sentences and per-text offsets."""
    texts = TextBuffer.of(strings)
    prev_byte = texts.data[:-1]
    curr_byte = texts.data[1:]
    breaks = 1 + np.flatnonzero(
        (prev_byte == ord("\n")) | _SENTENCE_ENDS[prev_byte] & WHITE_SPACE[curr_byte]
    )
    boundaries = np.union1d(breaks, texts.offsets)
    return texts.cut(boundaries).view(pa.large_string()), np.searchsorted(
        boundaries, texts.offsets
    )


def _extract_word_features(
    strings: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a feature row per distinct word, the row index of each word occurrence, and per-text offsets.

    A prefix feature is 0 if the word is shorter than the prefix.
    """
    texts = TextBuffer.of(
        pc.replace_substring_regex(pc.utf8_lower(strings), _OTHER_SEPARATORS, " ")
    )
    starts, ends = texts.runs(_WORD_BYTES)
    word_hashes, word_ids = factorize(texts.hashes(starts, ends))
    representatives = np.zeros(len(word_hashes), np.int64)
    representatives[word_ids] = np.arange(len(word_ids))
    prefixes = texts.eight_bytes(starts[representatives])
    lengths = (ends - starts)[representatives]
    stems = [
        (prefixes & LEADING_BYTE_MASKS[size]) * (lengths >= size)
        for size in _STEM_BYTES
    ]
    return (
        np.stack([word_hashes, *stems], axis=1).view(np.int64),
        word_ids,
        np.searchsorted(starts, texts.offsets),
    )


def _find_cue_occurrences(
    sentences: pa.Array, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence index and cue index of each cue occurrence, in text order. ``cues`` must be sorted."""
    features, word_ids, offsets = _extract_word_features(sentences)
    cue_ids = find_in_sorted(cues, features.ravel()).reshape(features.shape)
    matches = np.flatnonzero((cue_ids >= 0).any(axis=1)[word_ids])
    rows, columns = np.nonzero(cue_ids[word_ids[matches]] >= 0)
    return (
        np.searchsorted(offsets, matches[rows], "right") - 1,
        cue_ids[word_ids[matches[rows]], columns],
    )


def _hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Compute each sentence's hazard, -log(1 - p), from its summed cue weights. Hazards are additive under noisy-OR."""
    return np.logaddexp(0, _BIAS + weight_sums) - np.logaddexp(0, _BIAS)


@dataclass(frozen=True)
class _Bags:
    """Multiple-instance training data stored as flat arrays.

    Attributes:
        toxic: Whether each document is toxic.
        bag: Document index of each sentence that contains a cue.
        instance: Sentence index of each cue occurrence.
        cue: Cue index of each cue occurrence.
    """

    toxic: np.ndarray
    bag: np.ndarray
    instance: np.ndarray
    cue: np.ndarray

    @classmethod
    def of(cls, bags: pa.Table | pa.RecordBatch) -> Self:
        bag_ids = offsets_to_segment_ids(
            sizes_to_offsets(pc.list_value_length(bags["cues"]).to_numpy())
        )
        keys, instance_ids = factorize(
            bag_ids << 32 | pc.list_flatten(bags["sentences"]).to_numpy()
        )
        return cls(
            bags["label"].to_numpy() == 1,
            keys >> 32,
            instance_ids,
            pc.list_flatten(bags["cues"]).to_numpy(),
        )

    def gradient(self, params: np.ndarray, clean_weight: float) -> np.ndarray:
        """Compute the gradient of the noisy-OR negative log-likelihood.

        The loss is a sum over documents, so gradients from separate batches can be added.
        """
        weight_sums = np.bincount(self.instance, params[self.cue])
        leak = np.exp(params[-1])
        hazard = leak + np.bincount(self.bag, _hazards(weight_sums), len(self.toxic))
        bag_grad = np.where(
            self.toxic, np.exp(-hazard) / np.expm1(-hazard), clean_weight
        )
        instance_grad = bag_grad[self.bag] / (1 + np.exp(-_BIAS - weight_sums))
        return np.append(
            np.bincount(self.cue, instance_grad[self.instance], len(params) - 1),
            leak * bag_grad.sum(),
        )


@dataclass(frozen=True)
class ToxicityModel:
    cues: np.ndarray
    weights: np.ndarray
    leak_hazard: float

    @classmethod
    def fit(
        cls,
        cues: np.ndarray,
        loss_gradient: Callable[[np.ndarray], np.ndarray],
        penalty: float,
    ) -> Self:
        """Maximize the L2-regularized noisy-OR likelihood with Adam, constraining weights to be non-negative."""
        # The last parameter is the log of the leak hazard.
        params = np.append(np.full(len(cues), 0.5), -4.0)
        moment1, moment2 = np.zeros((2, len(params)))
        for step in range(1, _STEPS + 1):
            gradient = loss_gradient(params) + np.append(penalty * params[:-1], 0)
            moment1 = 0.9 * moment1 + 0.1 * gradient
            moment2 = 0.95 * moment2 + 0.05 * gradient**2
            direction = (
                moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-9)
            )
            params -= _STEP_SIZE * (1 - step / _STEPS) * direction
            params[:-1] = np.maximum(params[:-1], 0)
        is_active = params[:-1] > 0
        return cls(cues[is_active], params[:-1][is_active], float(np.exp(params[-1])))

    def judge(self, strings: pa.Array, sentence_threshold: float) -> pa.StructArray:
        sentences, offsets = _split_sentences(strings)
        sentence_ids, cue_ids = _find_cue_occurrences(sentences, self.cues)
        hazards = _hazards(
            np.bincount(sentence_ids, self.weights[cue_ids], len(sentences))
        )
        scores = -np.expm1(-hazards)
        toxic_ids = np.flatnonzero(scores >= sentence_threshold)
        starts = sizes_to_offsets(pc.utf8_length(sentences).to_numpy())
        toxic_spans = to_struct_array(
            start=starts[toxic_ids]
            - starts[offsets[offsets_to_segment_ids(offsets)[toxic_ids]]],
            sentence=sentences.take(toxic_ids).cast(pa.string()),
            score=scores[toxic_ids],
        )
        return to_struct_array(
            toxicity=-np.expm1(-self.leak_hazard - segment_sums(hazards, offsets)),
            toxic_sentences=to_list_array(
                toxic_spans, np.searchsorted(toxic_ids, offsets)
            ),
        )


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_per_class: int
) -> tuple[DataFrame, float]:
    """Sample up to ``max_per_class`` deduplicated, labelled texts per class.

    Also returns the clean-class weight that corrects for the downsampling.
    """
    labels = materialize(
        normalize_binary_labels(labels, "toxic").join(
            documents.select("doc_id").distinct(), "doc_id"
        )
    )
    weights = {
        label: max(1.0, count / max_per_class)
        for label, count in labels.groupBy("label").count().collect()
    }
    hashed = labels.withColumn("draw", F.hash("doc_id"))
    strata = (
        top_rows(hashed.filter(col("label") == label), max_per_class, "draw", "doc_id")
        for label in (0, 1)
    )
    sampled = documents.select("doc_id", "text").join(
        broadcast(reduce(DataFrame.union, strata)), "doc_id"
    )
    texts = sampled.select(
        fingerprint("label", "text").alias("key"),
        "label",
        sanitize_text().alias("text"),
    )
    return materialize(texts.dropDuplicates(["key"]).drop("key")), weights.get(
        0, 1.0
    ) / weights.get(1, 1.0)


def _count_features(sample: DataFrame) -> DataFrame:
    """Count each feature's total ``occurrences`` and the ``clean`` and ``toxic`` documents that contain it."""
    count_cols = ("occurrences", "clean", "toxic")

    def count_partition(batches):
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                features, word_ids, offsets = _extract_word_features(
                    batch["text"][rows]
                )
                unique_features, feature_ids = factorize(features.ravel())
                occurrences = feature_ids.reshape(features.shape)[word_ids].ravel()
                doc_features, offsets = unique_per_segment(
                    occurrences, offsets * features.shape[1]
                )
                is_toxic = (
                    np.repeat(batch["label"][rows].to_numpy(), np.diff(offsets)) == 1
                )
                counts = [
                    np.bincount(ids, minlength=len(unique_features))
                    for ids in (
                        occurrences,
                        doc_features[~is_toxic],
                        doc_features[is_toxic],
                    )
                ]
                yield pa.record_batch(
                    [unique_features, *counts], ["feature", *count_cols]
                )

    counts = sample.mapInArrow(
        count_partition, "feature long, occurrences long, clean long, toxic long"
    )
    return (
        counts.filter(col("feature") != 0)
        .groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )


def _select_candidate_cues(sample: DataFrame) -> tuple[np.ndarray, int]:
    """Return the sorted features significantly overrepresented in toxic documents, and their total occurrences."""
    toxic_rate = sample.agg(avg("label")).first()[0] or 0.0
    clean, toxic = col("clean"), col("toxic")
    z_score = try_divide(
        (1 - toxic_rate) * toxic - toxic_rate * clean,
        sqrt(toxic_rate * (1 - toxic_rate) * (clean + toxic)),
    )
    candidates = (
        _count_features(sample)
        .withColumn("evidence", z_score)
        .filter(
            (toxic >= _MIN_TOXIC_DOCUMENTS)
            & (z_score >= _MIN_EVIDENCE)
            & ((1 - toxic_rate) * toxic >= _MIN_LIFT * toxic_rate * clean)
        )
    )
    collected = candidates.select("feature", "occurrences").toArrow()
    return np.sort(collected["feature"].to_numpy()), int(
        collected["occurrences"].to_numpy().sum()
    )


def _build_bags(sample: DataFrame, cues: np.ndarray) -> DataFrame:
    """Return each document's ``label`` and its cue occurrences as parallel ``sentences`` and ``cues`` index arrays."""

    def encode_bags(strings: pa.Array) -> pa.Array:
        sentences, offsets = _split_sentences(strings)
        sentence_ids, cue_ids = _find_cue_occurrences(sentences, cues)
        offsets = np.searchsorted(sentence_ids, offsets)
        return to_struct_array(
            sentences=to_list_array(sentence_ids, offsets),
            cues=to_list_array(cue_ids, offsets),
        )

    @arrow_udf("sentences array<long>, cues array<long>")
    def encode_bags_udf(strings: pa.Array) -> pa.Array:
        return map_in_batches(encode_bags, strings)

    return sample.select("label", encode_bags_udf("text").alias("bag")).select(
        "label", "bag.*"
    )


def _collected_gradient(
    bags: DataFrame, clean_weight: float
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a driver-side gradient function, avoiding a Spark job per step. The bags must fit in memory."""
    collected = _Bags.of(bags.toArrow())
    return lambda params: collected.gradient(params, clean_weight)


def _distributed_gradient(
    bags: DataFrame, clean_weight: float, num_tasks: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a gradient function that sums per-partition gradients, reading the materialized bags batch by batch."""
    materialized = materialize(bags.repartition(num_tasks)).coalesce(num_tasks)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        def sum_gradients(batches):
            total = sum(
                (_Bags.of(batch).gradient(params, clean_weight) for batch in batches),
                np.zeros(len(params)),
            )
            yield pa.record_batch({"gradient": matrix_to_list_array(total[None])})

        return list_array_to_matrix(
            materialized.mapInArrow(sum_gradients, "gradient array<double>").toArrow()[
                "gradient"
            ]
        ).sum(axis=0)

    return compute_gradient


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents_per_class: int = 20_000,
    *,
    max_occurrences: int = 1_000_000,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    The model is fitted on the full texts of up to ``max_documents_per_class`` ids per class, sampled by hash and
    reweighted to the original class proportions. Every selected cue is fitted on all its occurrences in that sample.
    If there are at most ``max_occurrences`` in total, they are collected to the driver; otherwise each optimizer step
    runs as a Spark job, which is slower but gives the same model. The L2 ``penalty`` shrinks spurious cues and spreads
    weight across related ones, so the model generalizes to word forms not seen in training.

    Texts are deduplicated, and conflicting labels resolve to toxic. Without labels, the model flags nothing as toxic.
    """
    sample, clean_weight = _sample_training_data(
        documents, labels, max_documents_per_class
    )
    cues, num_occurrences = _select_candidate_cues(sample)
    bags = _build_bags(sample, cues)
    if num_occurrences <= max_occurrences:
        return ToxicityModel.fit(cues, _collected_gradient(bags, clean_weight), penalty)
    num_tasks = min(num_occurrences // max(max_occurrences, 1) + 1, _SUM_FAN_IN)
    return ToxicityModel.fit(
        cues, _distributed_gradient(bags, clean_weight, num_tasks), penalty
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.25
) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_sentences`` columns computed from the full ``text``, without a shuffle.

    Sentences scoring at least ``sentence_threshold`` are listed with their ``score`` and starting character offset.
    A null or empty text has no sentences and gets the leak probability. Rows are scored independently, so identical
    texts get identical scores, and empty input gives empty output. Other columns pass through unchanged, including
    nulls, unless they share a name with one of the two new columns.
    """

    @arrow_udf(
        "toxicity double, toxic_sentences array<struct<start: long, sentence: string, score: double>>"
    )
    def score_udf(strings: pa.Array) -> pa.Array:
        return map_in_batches(
            lambda batch: model.judge(batch, sentence_threshold), strings
        )

    return with_struct_fields(documents, score_udf(sanitize_text()))
