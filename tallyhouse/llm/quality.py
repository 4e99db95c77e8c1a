"""A quality classifier: ordinal regression from hashed text features to graded ratings."""

import json
import string
import zlib
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import to_utf8_bytes, to_list_array, chunked_udf
from tallyhouse.llm.ordering import hash_sample
from tallyhouse.llm.ordinal import SparseRows, fit_cumulative_link
from tallyhouse.llm.rows import nest_row, stored, text_or_empty, unnest_row
from tallyhouse.sources.literals import create_small_df
from tallyhouse.storage import files
from tallyhouse.storage.warehouse import leaving_no_scratch

FEATURE_SLOTS = 2**20
MAX_GRADES = 100

JUNK, TOXIC, CLEAN = range(3)

_WORD, _SHAPE, _REPEAT = range(3)
_FEATURE_TYPE = pa.struct({"slot": pa.int32(), "value": pa.float32()})


@dataclass(frozen=True)
class QualityModel:
    """Fitted ``weights`` for feature ``slots``, and ascending ``thresholds`` between ``grades``."""

    grades: list[int]
    thresholds: list[float]
    slots: list[int]
    weights: list[float]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file, so other corpora can be scored consistently."""
        files.publish_text(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(**json.loads(files.read_text(spark, path)))

    def score(self, text: Column | str) -> Column:
        """Return the weighted sum of a text's features, on the same scale as the thresholds."""

        def score_batch(texts: pa.Array) -> pa.Array:
            weights = np.zeros(FEATURE_SLOTS)
            weights[self.slots] = self.weights
            return pa.array(extract_hashed_features(texts).dot(weights))

        return chunked_udf(score_batch, pa.float64())(text_or_empty(text))

    def tail_probability(self, score: Column, grade: int) -> Column:
        """Return the probability of ``grade`` or higher; always 1 if there are no thresholds."""
        num_lower = sum(known_grade < grade for known_grade in self.grades)
        if not self.thresholds or not num_lower:
            return F.lit(1.0)
        if num_lower == len(self.grades):
            return F.lit(0.0)
        return 1 / (1 + F.exp(self.thresholds[num_lower - 1] - score))

    def expected_grade(self, score: Column) -> Column:
        """Return the probability-weighted mean grade, or null if the model has no grades."""
        expected = F.lit(min(self.grades, default=None)).cast("double")
        for prev_grade, grade in zip(self.grades, self.grades[1:], strict=False):
            expected += (grade - prev_grade) * self.tail_probability(score, grade)
        return expected


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Convert quality and toxicity flags to ratings: junk, toxic but well formed, or clean.

    The grade is null if a flag needed to determine it is null.
    """
    toxicity_grade = F.when(F.col("toxic") != 0, TOXIC).when(F.col("toxic") == 0, CLEAN)
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") != 0, toxicity_grade
    )
    return labels.select("doc_id", grade.alias("grade"))


@leaving_no_scratch
def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    max_examples: int = 20_000,
    max_features: int = 2048,
    min_evidence: float = 14.0,
    penalty: float = 0.1,
    iterations: int = 200,
) -> QualityModel:
    """Train a model to predict integer ``grade`` from ``text``, joining ``ratings`` on ``doc_id``.

    Samples up to ``max_examples`` rated documents by id hash, then selects the ``max_features``
    features whose presence depends most on the grade, requiring a G statistic of at least
    ``min_evidence``. The two size limits bound the data fitted on the driver.
    The fit runs to convergence, or logs a warning after ``iterations`` steps.

    Null ids and grades are ignored. Ids are deduplicated using the minimum grade and maximum text.
    With fewer than two distinct grades, fitting is skipped and the model rejects nothing.
    """
    examples_df = stored(_build_training_examples(docs, ratings, max_examples))
    labels = examples_df.select("doc_id", "grade").toArrow().sort_by("doc_id")
    grades, levels = np.unique(labels["grade"].to_numpy(), return_inverse=True)
    if len(grades) > MAX_GRADES:
        raise ValueError(f"{len(grades)} different grades are no rating scale")
    if len(grades) < 2:
        return QualityModel(grades.tolist(), [], [], [])
    features_df = examples_df.select("doc_id", "grade", F.inline("features"))
    grade_counts = dict(zip(grades.tolist(), np.bincount(levels).tolist(), strict=True))
    g_stats = dict(
        _select_informative_slots(
            features_df, grade_counts, min_evidence, max_features
        ).collect()
    )
    slots_df = create_small_df(docs.sparkSession, zip(g_stats), "slot int")
    selected = features_df.join(F.broadcast(slots_df), "slot").drop("grade").toArrow()
    selected = selected.sort_by([("doc_id", "ascending"), ("slot", "ascending")])
    slots, columns = np.unique(selected["slot"].to_numpy(), return_inverse=True)
    rows = pc.index_in(selected["doc_id"], labels["doc_id"]).to_numpy().astype(np.int64)
    values = selected["value"].to_numpy().astype(float)
    # Scale by the G statistic so the penalty doesn't suppress rare but informative features.
    scales = np.sqrt(
        [g_stats[slot] for slot in slots] / np.bincount(columns, values**2)
    )
    features = SparseRows(len(levels), rows, columns, values * scales[columns])
    weights, thresholds = fit_cumulative_link(
        features, len(slots), levels, penalty, iterations
    )
    return QualityModel(
        *(array.tolist() for array in (grades, thresholds, slots, weights * scales))
    )


def with_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    min_grade: int = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or higher) and ``keep``.

    Each ``text`` is scored in full and independently, without a shuffle, so identical texts get
    identical results. Null or blank text is scored as having no features and has ``keep`` false.
    All rows are returned regardless of id, and input columns are preserved unless an output column
    has the same name. Empty input produces empty output.
    """
    scored_df = nest_row(
        docs, score=model.score("text"), has_words=text_or_empty("text").rlike(r"\S")
    )
    tail_probability = model.tail_probability(F.col("score"), min_grade)
    return unnest_row(
        scored_df,
        expected_grade=model.expected_grade(F.col("score")),
        tail_probability=tail_probability,
        keep=F.col("has_words") & (tail_probability >= min_probability),
    )


def extract_hashed_features(texts: pa.Array) -> SparseRows:
    """Return length-normalised hashed features: ``sqrt(feature count / word count)`` per text.

    Each word contributes a word feature (lowercased, surrounding punctuation stripped), a shape
    feature (its punctuation and whether it is uppercase), and a repeat feature if it equals the
    previous word.
    """
    words = pc.utf8_split_whitespace(texts)
    is_word = pc.not_equal(words.flatten(), "")
    doc_idx = pc.list_parent_indices(words).filter(is_word).to_numpy()
    encoded = words.flatten().filter(is_word).dictionary_encode()
    vocab = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    word_slots = _hash_to_slots(
        pc.utf8_lower(pc.utf8_trim(vocab, string.punctuation)), _WORD
    )
    shape_slots = _hash_to_slots(
        pc.replace_substring_regex(vocab, r"[\pL\pN]+", "a"), _SHAPE
    )
    shape_slots ^= pc.utf8_is_upper(vocab).to_numpy(zero_copy_only=False)
    row_offsets = doc_idx * FEATURE_SLOTS
    repeats = (
        row_offsets[1:][(word_ids[1:] == word_ids[:-1]) & (doc_idx[1:] == doc_idx[:-1])]
        + _REPEAT
    )
    flat_idx = np.concatenate(
        [
            row_offsets + word_slots[word_ids],
            row_offsets + shape_slots[word_ids],
            repeats,
        ]
    )
    unique_idx, counts = np.unique(flat_idx, return_counts=True)
    rows, columns = np.divmod(unique_idx, FEATURE_SLOTS)
    return SparseRows(
        len(texts), rows, columns, np.sqrt(counts / np.bincount(doc_idx)[rows])
    )


def _hash_to_slots(names: pa.Array, seed: int) -> np.ndarray:
    encoded = names.dictionary_encode()
    slots = [
        zlib.crc32(name, seed) % FEATURE_SLOTS
        for name in to_utf8_bytes(encoded.dictionary)
    ]
    return np.array(slots, np.int64)[encoded.indices.to_numpy()]


def _build_training_examples(
    docs: DataFrame, ratings: DataFrame, limit: int
) -> DataFrame:
    def extract_feature_lists(texts: pa.Array) -> pa.Array:
        features = extract_hashed_features(texts)
        fields = [
            pa.array(features.columns, pa.int32()),
            pa.array(features.values, pa.float32()),
        ]
        entries = pa.StructArray.from_arrays(fields, type=_FEATURE_TYPE)
        return to_list_array(
            entries, np.bincount(features.rows, minlength=features.count)
        )

    grades_df = (
        ratings.dropna(subset="grade")
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    matched_df = grades_df.join(docs.select("doc_id").distinct(), "doc_id")
    sample_df = hash_sample(stored(matched_df), "doc_id", limit)
    texts_df = docs.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    deduped_df = texts_df.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
    features_udf = chunked_udf(extract_feature_lists, pa.list_(_FEATURE_TYPE))
    return deduped_df.select(
        "doc_id", "grade", features_udf(text_or_empty("text")).alias("features")
    )


def _select_informative_slots(
    features_df: DataFrame,
    grade_counts: dict[int, int],
    min_evidence: float,
    limit: int,
) -> DataFrame:
    """Return the top slots by ``evidence``, the G statistic of feature presence against grade."""
    doc_freq = F.count("*") / sum(grade_counts.values())
    g_stat = F.lit(0.0)
    for grade, count in grade_counts.items():
        present = F.count_if(F.col("grade") == grade)
        for observed, expected in (
            (present, count * doc_freq),
            (count - present, count * (1 - doc_freq)),
        ):
            g_stat += F.when(
                observed > 0, 2 * observed * F.log(observed / expected)
            ).otherwise(0.0)
    scored_df = features_df.groupBy("slot").agg(g_stat.alias("evidence"))
    return (
        scored_df.filter(F.col("evidence") >= min_evidence)
        .orderBy(F.desc("evidence"), "slot")
        .limit(limit)
    )
