"""Toxic span detection and document scoring with a conditional random field (CRF)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from hourbook.llm.arrays import (
    merge_intervals,
    parent_indices_at,
    expand_ranges,
    build_struct_list_array,
    window_starts,
)
from hourbook.llm.corpus import (
    select_documents,
    map_text_batches,
    materialize_compact,
    exclude_documents,
)
from hourbook.llm.crf import Chains, Tagger, minimize
from hourbook.llm.cues import tag_by_cues
from hourbook.llm.fitted import load_model_params, save_model_params
from hourbook.llm.hashing import RollingHash
from hourbook.llm.words import Words
from hourbook.parameters import require_positive

# Maximum training sample size per class (toxic and clean), in texts and in bytes.
SAMPLE_TEXTS = 2000
SAMPLE_BYTES = 3 << 20

# A sampled text is a near-duplicate if at least this share of its shingles occurs in earlier texts.
DEDUP_SHINGLE_WORDS = 5
DEDUP_SIMILARITY_THRESHOLD = 0.8

# A text is scored by its most toxic window of this many words, so length cannot dilute the score.
SEVERITY_WINDOW_WORDS = 200

_SCORES_SCHEMA = """
    doc_id long, score double, n_words long, toxic_words double,
    spans array<struct<start: long, end: long, probability: double>>
"""


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic calibration that maps its marginals to a document score."""

    tagger: Tagger
    intercept: float
    slope: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that later corpora are scored consistently."""
        save_model_params(
            spark, path, intercept=self.intercept, slope=self.slope, **vars(self.tagger)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        params = load_model_params(spark, path)
        intercept = params.pop("intercept")
        slope = params.pop("slope")
        return cls(Tagger(**params), intercept, slope)

    def score_batch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch["text"].to_pylist())
        marginals = self.tagger.marginals(Chains.of(words))
        prefix_sums = np.append(0.0, marginals.cumsum())
        scores = _sigmoid(
            self.intercept + self.slope * _compute_severities(marginals, words.offsets)
        )

        toxic_indices = np.flatnonzero(marginals >= 0.5)
        rows, starts, ends = merge_intervals(
            parent_indices_at(words.offsets, toxic_indices),
            toxic_indices,
            toxic_indices + 1,
        )
        # Round off floating-point noise, which varies with the other texts in the batch.
        spans = {
            "start": words.starts[starts] - words.text_starts[rows],
            "end": words.ends[ends - 1] - words.text_starts[rows],
            "probability": (
                (prefix_sums[ends] - prefix_sums[starts]) / (ends - starts)
            ).round(6),
        }
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": scores.round(8),
                "n_words": np.diff(words.offsets),
                "toxic_words": np.diff(prefix_sums[words.offsets]).round(6),
                "spans": build_struct_list_array(len(batch), rows, **spans),
            }
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    spans_column: str | None = None,
    sample_texts: int = SAMPLE_TEXTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit a model on the texts whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    ``spans_column`` names a column of ``labels`` with the ``start`` and ``end`` character offsets
    of each toxic span. If omitted, word labels are inferred: a word in a toxic text is tagged if
    its stem or form distinguishes toxic texts from clean ones.

    Training uses a hash-based sample of whole, distinct texts, capped at ``sample_texts`` and
    ``sample_bytes`` per class. Other label values are ignored, and a text with conflicting labels
    is treated as toxic. With too few toxic examples, the model flags nothing as toxic.
    """
    require_positive(sample_texts=sample_texts, sample_bytes=sample_bytes)
    sample = _deduplicate_sample(
        _sample_labelled_texts(docs, labels, spans_column, sample_texts, sample_bytes)
    )
    chains = Chains.of_texts([row.text for row in sample])
    is_toxic = np.array([row.toxic == 1 for row in sample], bool)
    tags = _tag_by_spans(sample) if spans_column else tag_by_cues(chains, is_toxic)
    tagger = Tagger.fit(chains, tags)
    if not tags.any():
        return ToxicityModel(tagger, tagger.bias, 0.0)
    severities = _compute_severities(tagger.marginals(chains), chains.offsets)
    return ToxicityModel(tagger, *_fit_platt_scaling(severities, is_toxic))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the full text of each document without a shuffle, ignoring other columns.

    Returns ``doc_id``, a ``score`` from 0 to 1, ``n_words``, the expected number of
    ``toxic_words``, and the toxic ``spans`` as zero-based, end-exclusive character offsets with
    their mean ``probability``. Null or empty text gets the minimum score and no spans. Duplicate
    rows are each scored, rows with a null id are dropped, and empty input returns no rows.
    """
    return map_text_batches(select_documents(docs), model.score_batch, _SCORES_SCHEMA)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = 0.5
) -> DataFrame:
    """Drop rows whose id is null or has any text scoring at least ``threshold``."""
    return exclude_documents(
        docs, score_toxicity(docs, model).filter(F.col("score") >= threshold)
    )


def _sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    spans_column: str | None,
    max_texts: int,
    max_bytes: int,
) -> list[Row]:
    """Select the sample using hashes and lengths, so that only the sampled texts are shuffled."""
    texts = select_documents(docs).withColumn("text_hash", F.xxhash64("text"))
    spans = F.col(spans_column) if spans_column else F.lit(None).cast("int")
    label = F.struct(F.col("toxic").cast("int").alias("toxic"), spans.alias("spans"))
    labelled = materialize_compact(
        texts.select("doc_id", "text_hash", F.octet_length("text").alias("size"))
        .join(labels.select("doc_id", label.alias("label")), "doc_id")
        .filter(F.col("label.toxic").isin(0, 1))
        .groupBy("text_hash", "size")
        .agg(F.max("label").alias("label"))
        .select("text_hash", "size", "label.*")
    ).filter(F.col("size") <= max_bytes)
    clean, toxic = (
        labelled.filter(f"toxic = {n}").orderBy("text_hash").limit(max_texts)
        for n in "01"
    )
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy("toxic").orderBy("text_hash")
    )
    selected = (
        clean.union(toxic)
        .withColumn("so_far", cumulative_bytes)
        .filter(F.col("so_far") <= max_bytes)
    )
    sample = texts.join(F.broadcast(selected), "text_hash").select(
        "text", "toxic", "spans"
    )
    return sorted(sample.distinct().collect(), key=lambda row: row.text)


def _deduplicate_sample(sample: list[Row]) -> list[Row]:
    """Drop near-duplicates of earlier texts, so their incidental words are not learned as cues."""
    chains = Chains.of_texts([row.text for row in sample])
    starts = window_starts(chains.offsets, DEDUP_SHINGLE_WORDS)
    text_indices = parent_indices_at(chains.offsets, starts)
    shingles = RollingHash(chains.table[chains.rows, 0]).windows(DEDUP_SHINGLE_WORDS)[
        starts
    ]
    # Deduplicate per label: clean and toxic texts that differ by a few words are the best examples.
    shingles += np.array([row.toxic for row in sample], np.uint64)[text_indices]
    _, first_indices, inverse = np.unique(
        shingles, return_index=True, return_inverse=True
    )
    seen_counts = np.bincount(
        text_indices, text_indices[first_indices][inverse] < text_indices, len(sample)
    )
    duplicate_mask = seen_counts >= DEDUP_SIMILARITY_THRESHOLD * np.bincount(
        text_indices, minlength=len(sample)
    ).clip(1)
    return [
        row for row, is_duplicate in zip(sample, duplicate_mask) if not is_duplicate
    ]


def _tag_by_spans(sample: list[Row]) -> np.ndarray:
    """Tag the words that overlap a labelled span."""
    tag_arrays = [np.zeros(0, bool)]
    for row in sample:
        words = Words([row.text])
        tags = np.zeros(len(words), bool)
        for span in row.spans or []:
            if (
                span
                and span.start is not None
                and span.end is not None
                and span.start < span.end
            ):
                start, end = words.text_starts[0] + np.array([span.start, span.end])
                tags[
                    words.ends.searchsorted(start, "right") : words.starts.searchsorted(
                        end
                    )
                ] = 1
        tag_arrays.append(tags)
    return np.concatenate(tag_arrays)


def _compute_severities(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's maximum expected toxic word count over sliding windows, log-scaled."""
    prefix_sums = np.append(0.0, marginals.cumsum())
    word_counts = np.diff(offsets)
    window_counts = np.maximum(word_counts - SEVERITY_WINDOW_WORDS, 0) + 1
    starts = expand_ranges(offsets[:-1], window_counts)
    window_sums = (
        prefix_sums[
            starts
            + np.minimum(word_counts, SEVERITY_WINDOW_WORDS).repeat(window_counts)
        ]
        - prefix_sums[starts]
    )
    return np.log1p(
        np.maximum.reduceat(window_sums, window_counts.cumsum() - window_counts)
    )


def _fit_platt_scaling(
    severities: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression with Platt's smoothed targets; return its intercept and slope."""
    features = np.column_stack([np.ones(len(is_toxic)), severities])
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )

    def loss_and_gradient(theta: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ theta
        return (np.logaddexp(0, logits) - targets * logits).sum(), (
            _sigmoid(logits) - targets
        ) @ features

    intercept, slope = minimize(loss_and_gradient, np.zeros(2), tolerance=1e-8)
    return float(intercept), float(slope)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
