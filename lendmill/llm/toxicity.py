"""Toxicity classification based on which of two zstandard dictionaries compresses a text better.

Toxic text consists mostly of neutral words. Naively trained dictionaries differ mainly in which of those they happen
to contain, and that noise masks the few discriminative words. Each dictionary therefore holds its class-specific words,
followed by the frequent words in a shared layout so that their effect cancels out. Before compression, every word is
replaced by an 8-byte hash, so short and long insults have equal weight and harmless words cannot match on a
substring.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from lendmill.llm.documents import with_struct_fields
from lendmill.llm.tasks import Batches, make_arrow_udf, map_batches
from lendmill.llm.words import PUNCTUATION, Words, combine_hashes
from lendmill.scratch import materialize, short_lived

_WINDOW_WORDS = 32
_TYPICAL_WORDS, _FREQUENT_WORDS = 4096, 256

# Minimum likelihood ratio for a class-specific word, and the minimum counts that calibration selects from.
_LEAST_RATIO, _LEAST_USES = 10, (2, 3, 5, 10)

_FOLDS = 4
# Cap on a window's gain: the bytes saved by the toxic dictionary relative to the non-toxic one.
_MAX_GAIN = 31
# Quantile of non-toxic window gains used as the window threshold.
_ORDINARY_QUANTILE = 0.9
# Smoothing: assume this many extra non-toxic windows per text, so that a single word does not flag a short text.
_PRIOR_WINDOWS = 3
_RIDGE, _NEWTON_STEPS = 0.05, 30

# Hashes have no redundancy, so the fast strategy loses nothing; the large hash table keeps every word matchable.
_COMPRESSION_PARAMS = dict(
    strategy=zstandard.STRATEGY_FAST,
    target_length=1,
    min_match=5,
    hash_log=18,
    window_log=17,
)


@dataclass(frozen=True)
class Dictionaries:
    """Raw content of the toxic and non-toxic zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def gain_counts(self, hashed_texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return a histogram for each hashed text of the bytes saved per window by the toxic dictionary."""
        compress_toxic = _build_compressor(self.toxic).compress
        compress_non_toxic = _build_compressor(self.ordinary).compress
        counts = np.zeros((len(hashed_texts), _MAX_GAIN + 1), np.int32)
        for histogram, hashes in zip(counts, hashed_texts):
            for start in range(0, len(hashes), _WINDOW_WORDS):
                window = hashes[start : start + _WINDOW_WORDS].tobytes()
                histogram[
                    min(
                        max(
                            len(compress_non_toxic(window))
                            - len(compress_toxic(window)),
                            0,
                        ),
                        _MAX_GAIN,
                    )
                ] += 1
        return counts


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier: two dictionaries, a per-window gain threshold and logistic regression weights.

    ``log_loss`` is the cross-validated loss on the training sample.
    """

    dictionaries: Dictionaries
    window_threshold: int
    weights: tuple[float, ...]
    log_loss: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` (the probability that the whole ``text`` is toxic), ``toxic_windows`` and ``predicted``.

        ``predicted`` is 1 when ``score >= 0.5``. Each row is scored independently on its text alone, so duplicate
        rows get the same score. Null or empty text scores the same as text with no toxic windows.

        Texts are never truncated, and an empty input gives an empty result. Other columns pass through unchanged,
        including nulls, unless overwritten by an output column of the same name.
        """
        score_udf = make_arrow_udf(
            documents.sparkSession,
            self._judge,
            "score double, predicted int, toxic_windows long",
        )
        return with_struct_fields(documents, score_udf(_valid_utf8_text()))

    def drop_toxic(self, documents: DataFrame) -> DataFrame:
        """Filter out rows that ``score`` predicts to be toxic, leaving the rest unchanged."""
        predict_udf = make_arrow_udf(
            documents.sparkSession,
            lambda texts: self._judge(texts).field("predicted"),
            "int",
        )
        return documents.filter(predict_udf(_valid_utf8_text()) == 0)

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        counts = self.dictionaries.gain_counts(_hash_words(texts))
        scores = _sigmoid(_build_features(counts, self.window_threshold) @ self.weights)
        fields = (
            scores,
            (scores >= 0.5).astype(np.int32),
            counts[:, self.window_threshold + 1 :].sum(axis=1),
        )
        return pa.StructArray.from_arrays(
            fields, ["score", "predicted", "toxic_windows"]
        )


def train_toxicity(
    documents: DataFrame, labels: DataFrame, max_per_class: int = 4000
) -> ToxicityModel:
    """Train a model on the full text of up to ``max_per_class`` documents per class, sampled by hash.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0). Other labels and null ids are ignored, and an id with both
    labels is treated as toxic. Duplicate ids keep the maximum text. Thresholds are calibrated on out-of-fold
    gains. Without toxic examples, the model never predicts toxic.
    """
    spark = documents.sparkSession
    with short_lived(spark):
        sample = materialize(
            _sample_training_documents(documents, labels, max_per_class), "sample"
        )
        vocabulary = _Vocabulary.count(sample)
        fold_dicts = [
            vocabulary.dictionaries(np.arange(_FOLDS) != fold) for fold in range(_FOLDS)
        ]
        gains = map_batches(
            sample,
            partial(_compute_held_out_gains, fold_dicts),
            "doc_id long, toxic int, gains array<int>",
        )
        examples = gains.toArrow().sort_by("doc_id")
    toxic = examples["toxic"].to_numpy()
    counts = (
        pc.list_flatten(examples["gains"])
        .to_numpy()
        .reshape(-1, len(_LEAST_USES), _MAX_GAIN + 1)
    )
    candidates = zip(
        vocabulary.dictionaries(np.ones(_FOLDS, bool)), counts.swapaxes(0, 1)
    )
    return min(
        (_calibrate_model(*candidate, toxic) for candidate in candidates),
        key=lambda model: model.log_loss,
    )


def _calibrate_model(
    dictionaries: Dictionaries, counts: np.ndarray, labels: np.ndarray
) -> ToxicityModel:
    """Fit the threshold and weights on held-out gains, adding an empty text to guarantee a non-toxic example."""
    counts = np.pad(counts, ((0, 1), (0, 0)))
    labels = np.append(labels, 0)
    non_toxic_cumsum = counts[labels == 0].sum(axis=0).cumsum()
    threshold = int(
        np.searchsorted(non_toxic_cumsum, _ORDINARY_QUANTILE * non_toxic_cumsum[-1])
    )
    features = _build_features(counts, threshold)
    weights = _fit_logistic(features, labels)
    # Enforce monotonicity: a higher gain must never lower the toxicity score.
    while weights[1:].min() < 0:
        features[:, 1 + weights[1:].argmin()] = 0
        weights = _fit_logistic(features, labels)
    log_loss = np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).mean()
    return ToxicityModel(
        dictionaries, threshold, tuple(weights.tolist()), float(log_loss)
    )


def _valid_utf8_text() -> Column:
    return make_valid_utf8("text")


def _sample_training_documents(
    documents: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    matched_labels = deduplicated_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    non_toxic, toxic = (
        matched_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for label in (0, 1)
    )
    return (
        documents.select("doc_id", "text")
        .join(broadcast(materialize(non_toxic.union(toxic), "chosen")), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max(_valid_utf8_text()).alias("text"))
        .withColumns(
            {"doc_id": col("doc_id").cast("long"), "fold": pmod(F.hash("text"), _FOLDS)}
        )
    )


def _hash_words(texts: pa.Array) -> list[np.ndarray]:
    words = Words(pc.utf8_lower(texts), PUNCTUATION)
    return np.split(words.hashes(), words.bounds[1:])[:-1]


def _extract_word_contexts(batches: Batches) -> Batches:
    """Yield each word's first occurrence per text, with a hash of its neighbours for deduplicating copied text."""
    for batch in batches:
        words, contexts = [], []
        for hashes in _hash_words(batch["text"]):
            distinct, first_indices = np.unique(hashes, return_index=True)
            padded = np.pad(hashes, 1)
            words.append(distinct.view(np.int64))
            contexts.append(
                combine_hashes([padded[first_indices], padded[first_indices + 2]]).view(
                    np.int64
                )
            )
        labels = {
            name: np.repeat(batch[name].to_numpy(), list(map(len, words)))
            for name in ("toxic", "fold")
        }
        yield pa.record_batch(
            {
                "word": np.concatenate(words),
                "context": np.concatenate(contexts),
                **labels,
            }
        )


@dataclass(frozen=True)
class _Vocabulary:
    """Candidate dictionary words, with their counts (``uses``) and corpus totals (``all_uses``) by class and fold."""

    codes: np.ndarray
    uses: np.ndarray
    all_uses: np.ndarray

    @classmethod
    def count(cls, sample: DataFrame) -> "_Vocabulary":
        """Count words in Spark and collect only the most frequent and most class-specific ones to the driver."""
        col_names = [
            [f"uses_{label}_{fold}" for fold in range(_FOLDS)] for label in (0, 1)
        ]
        count_exprs = [
            count_if((col("toxic") == label) & (col("fold") == fold)).alias(
                col_names[label][fold]
            )
            for label, fold in np.ndindex(2, _FOLDS)
        ]
        occurrences = map_batches(
            sample,
            _extract_word_contexts,
            "word long, context long, toxic int, fold int",
        )
        deduplicated = occurrences.groupBy("word", "context", "toxic").agg(
            F.min("fold").alias("fold")
        )
        words = materialize(deduplicated.groupBy("word").agg(*count_exprs), "words")
        totals_row = words.agg(
            *(coalesce(F.sum(name), lit(0)) for names in col_names for name in names)
        ).first()
        totals = np.reshape(totals_row, (2, _FOLDS))

        class_counts = [sum(map(col, names)) for names in col_names]
        selected = words.orderBy(desc(sum(class_counts)), "word").limit(_FREQUENT_WORDS)
        for label in (0, 1):
            odds = float(totals[label].sum() / max(totals[1 - label].sum(), 1))
            class_words = words.filter(
                class_counts[label] >= _LEAST_RATIO / 2 * odds * class_counts[1 - label]
            )
            selected = selected.union(
                class_words.orderBy(desc(class_counts[label]), "word").limit(
                    2 * _TYPICAL_WORDS
                )
            )
        table = np.unique(
            np.column_stack(
                [column.to_numpy() for column in selected.toArrow().columns]
            ),
            axis=0,
        )
        return cls(table[:, 0], table[:, 1:].reshape(-1, 2, _FOLDS), totals)

    def dictionaries(self, fold_mask: np.ndarray) -> list[Dictionaries]:
        """Train a dictionary pair on the selected folds for each minimum count in ``_LEAST_USES``."""
        counts, totals = (
            fold_counts[..., fold_mask].sum(axis=-1)
            for fold_counts in (self.uses, self.all_uses)
        )
        rates = counts / np.maximum(totals, 1)
        other_rates = ((counts + 1) / np.maximum(totals, 1))[:, ::-1]
        return [
            self._pair(
                counts, (counts >= min_count) & (rates >= _LEAST_RATIO * other_rates)
            )
            for min_count in _LEAST_USES
        ]

    def _pair(self, counts: np.ndarray, is_class_specific: np.ndarray) -> Dictionaries:
        frequent = self._most_used(
            counts.sum(axis=1) * ~is_class_specific.any(axis=1), _FREQUENT_WORDS
        )
        non_toxic, toxic = (
            self._most_used(column, _TYPICAL_WORDS) + frequent
            for column in (counts * is_class_specific).T
        )
        return Dictionaries(toxic, non_toxic)

    def _most_used(self, counts: np.ndarray, max_words: int) -> bytes:
        """Return the top word hashes, padded to a fixed size. The most frequent go last, where matches cost fewest bits."""
        top_indices = np.argsort(counts, kind="stable")[-max_words:]
        return (
            self.codes[top_indices[counts[top_indices] > 0]]
            .tobytes()
            .rjust(max_words * self.codes.itemsize, b"\0")
        )


def _compute_held_out_gains(
    unseen_by: Sequence[Sequence[Dictionaries]], batches: Batches
) -> Batches:
    for batch in batches:
        for fold, dict_pairs in enumerate(unseen_by):
            held_out = batch.filter(pc.equal(batch["fold"], fold))
            hashed_texts = _hash_words(held_out["text"])
            gains = pa.array(
                list(
                    np.hstack([pair.gain_counts(hashed_texts) for pair in dict_pairs])
                ),
                pa.list_(pa.int32()),
            )
            yield pa.record_batch(
                {
                    "doc_id": held_out["doc_id"],
                    "toxic": held_out["toxic"],
                    "gains": gains,
                }
            )


@lru_cache(maxsize=2)
def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _build_features(counts: np.ndarray, threshold: int) -> np.ndarray:
    """Build intercept, mean and max features from gains above the threshold. Long texts cannot dilute the max."""
    excess = np.maximum(np.arange(_MAX_GAIN + 1) - threshold, 0)
    mean_excess = counts @ excess / (counts.sum(axis=1) + _PRIOR_WINDOWS)
    max_excess = ((counts > 0) * excess).max(axis=1)
    return np.column_stack(
        (np.ones(len(counts)), np.sqrt(mean_excess), np.sqrt(max_excess / _MAX_GAIN))
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ weights)
        hessian = (features.T * scores * (1 - scores)) @ features + _RIDGE * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (scores - labels) + _RIDGE * weights
        )
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
