"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. The labelled texts of each
language are clustered with spherical k-means, so different styles and lengths get their own centroids. A text is
assigned the language of the centroid with the highest cosine similarity. It is rejected as an outlier if it is much
further from that centroid than the language's labelled texts of similar length are.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    row_number,
    stddev_pop,
    struct,
    xxhash64,
)

from racelake.llm.tables import store, store_large_rows
from racelake.llm.tasks import release_memory, decode_texts
from racelake.operators.joins import skew_join

UNDETERMINED = "und"
FEATURE_BITS = 15
LONGEST_NGRAM = 3
# Each centroid takes 128 KB, so the model is broadcast in blocks of about 64 MB.
CENTROIDS_PER_BLOCK = 512

# Texts are bucketed into length classes by the bit length of their letter count.
LENGTH_CLASSES = 32
# Pseudo-count for smoothing a class's radius towards the wider radius of the next shorter class.
PRIOR_TEXT_COUNT = 10
# A text is never rejected if its cosine similarity is at least this fraction of its class mean.
SAFE_SHARE = 0.5
MAX_RADIUS = 0.98

_NUM_FEATURES = 1 << FEATURE_BITS
_CHARACTERS_AT_ONCE = 1 << 20
# Distance comes first, so the minimum of several predictions is the one for the nearest centroid.
_PREDICTION_SCHEMA = (
    "distance double, lang_pred string, length_class long, rejected boolean"
)


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and one materialised row per ``lang`` with its ``centroids`` and ``spreads`` by length class."""

    idf: np.ndarray
    languages: DataFrame
    blocks: int

    def block(self, number: int) -> tuple[np.ndarray, list[str], list[list[float]]]:
        """Return one block's centroids as matrix columns, with each centroid's language and radii by length class."""
        rows = (
            self.languages.where(pmod(xxhash64("lang"), self.blocks) == number)
            .orderBy("lang")
            .collect()
        )
        entries = [
            (centroid, row.lang, _compute_rejection_radii(row.spreads or {}))
            for row in rows
            for centroid in row.centroids
        ]
        centroids, languages, radii = (
            map(list, zip(*entries)) if entries else ([], [], [])
        )
        return (
            np.frombuffer(b"".join(centroids), np.float32)
            .reshape(-1, _NUM_FEATURES)
            .T.copy(),
            languages,
            radii,
        )


def fit(
    labelled_df: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    n_stddevs: float = 3.0,
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and a letter in ``text``. Supports any number of languages.

    Centroids are fitted on a hash-based sample of at most ``sample_per_language`` distinct texts per language.
    IDF weights and radii use all rows, including duplicates. The unsmoothed radius of a length class is its mean cosine
    distance plus ``n_stddevs`` standard deviations.
    """
    labelled_df = labelled_df.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select("lang", "text")
    idf = _compute_idf(labelled_df)
    samples = _sample_training_vectors(labelled_df, sample_per_language, idf).groupBy(
        "lang"
    )
    schema = "lang string, centroids array<binary>"
    centroids_df = store_large_rows(
        samples.applyInArrow(
            lambda sample: _fit_spherical_kmeans(sample, centroids_per_language), schema
        )
    )
    n_blocks = max(
        math.ceil(centroids_df.count() * centroids_per_language / CENTROIDS_PER_BLOCK),
        1,
    )
    model = LanguageModel(idf, centroids_df.withColumn("spreads", lit(None)), n_blocks)

    correct_df = (
        _with_predictions(labelled_df, "text", model)
        .select("lang", "verdict.*")
        .where("lang = lang_pred")
    )
    mean_distance = avg("distance")
    radius = greatest(
        mean_distance + n_stddevs * stddev_pop("distance"),
        1 - SAFE_SHARE * (1 - mean_distance),
    )
    class_stats_df = correct_df.groupBy("lang", "length_class").agg(
        struct(F.round(radius, 6), F.count("*")).alias("spread")
    )
    spreads = map_from_entries(collect_list(struct("length_class", "spread"))).alias(
        "spreads"
    )
    return replace(
        model,
        languages=centroids_df.join(
            store(class_stats_df.groupBy("lang").agg(spreads)), "lang", "left"
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (cosine similarity, 0 to 1) and ``rejected`` for every row.

    Texts are not truncated. A rejected text still reports its nearest language. Null texts and texts without letters
    are labelled ``und``, score 0 and are rejected. An empty model labels every text ``und`` but rejects only those that
    are null or have no letters. Ties go to the language that sorts first. Duplicate rows and null ids are preserved,
    and empty input returns no rows.
    """
    predictions_df = _with_predictions(
        docs.select("doc_id", "text"), "text", model
    ).select("doc_id", "verdict.*")
    return predictions_df.select(
        "doc_id", "lang_pred", expr("greatest(1 - distance, 0) AS score"), "rejected"
    )


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects and return the rest unchanged, without shuffling them."""
    predictions_df = _with_predictions(
        docs.select(struct("*").alias("row")), "row.text", model
    )
    return predictions_df.where("NOT verdict.rejected").select("row.*")


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the hashed n-grams of a text, their counts, and the number of letters.

    Letters are lower-cased, and each run of non-letters is treated as a single space.
    """
    features, counts, n_letters = [], [], 0
    context = np.zeros(1, np.uint32)
    text += " "
    for start in range(0, len(text), _CHARACTERS_AT_ONCE):
        chunk = np.frombuffer(
            text[start : start + _CHARACTERS_AT_ONCE].lower().encode("utf-32-le"), "<u4"
        )
        is_letter = np.strings.isalpha(chunk.view("<U1"))
        n_letters += int(np.count_nonzero(is_letter))
        keep_mask = is_letter | np.concatenate([context[-1:] != 0, is_letter[:-1]])
        code_points = np.concatenate([context, (chunk * is_letter)[keep_mask]])
        hashes = np.ones(len(code_points) + 1, np.uint32)
        ngram_hashes = []
        for offset in range(LONGEST_NGRAM):
            hashes = (hashes[:-1] + code_points[offset:]) * np.uint32(0x9E3779B1)
            ngram_hashes.append(hashes[max(len(context) - offset, 0) :])
        chunk_features, chunk_counts = np.unique(
            np.concatenate(ngram_hashes) >> (32 - FEATURE_BITS), return_counts=True
        )
        features.append(chunk_features)
        counts.append(chunk_counts)
        context = code_points[1 - LONGEST_NGRAM :]
    if len(features) > 1:
        totals = np.bincount(np.concatenate(features), np.concatenate(counts))
        return np.flatnonzero(totals).astype(np.uint32), totals[totals > 0], n_letters
    return features[0], counts[0], n_letters


def _tfidf_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    features, counts, n_letters = ngram_counts(text)
    weights = (1 + np.log(counts.astype(np.float32))) * idf[features]
    return features, weights / np.sqrt(weights @ weights), n_letters


def _compute_idf(labelled_df: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights. An extra feature present in every text tracks the total document count."""

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_FEATURES + 1, np.int64)
        for text in (text for batch in batches for text in decode_texts(batch["text"])):
            counts[ngram_counts(text)[0]] += 1
            counts[-1] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts_df = labelled_df.select("text").mapInArrow(
        count_doc_frequencies, "feature long, texts long"
    )
    doc_frequencies = np.zeros(_NUM_FEATURES + 1)
    for feature, count in (
        partial_counts_df.groupBy("feature").agg(F.sum("texts")).collect()
    ):
        doc_frequencies[feature] = count
    return (1 + np.log((1 + doc_frequencies[-1]) / (1 + doc_frequencies[:-1]))).astype(
        np.float32
    )


def _sample_training_vectors(
    labelled_df: DataFrame, limit: int, idf: np.ndarray
) -> DataFrame:
    """Return sparse vectors for up to ``limit`` distinct texts per language, sampled before any text is shuffled."""

    def vectorise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [_tfidf_vector(text, idf) for text in decode_texts(batch["text"])]
            features, weights = (
                pa.array([vector[i].tobytes() for vector in vectors], pa.binary())
                for i in (0, 1)
            )
            yield batch.drop_columns("text").append_column(
                "features", features
            ).append_column("weights", weights)

    hashed_df = labelled_df.withColumn("lot", xxhash64("text"))
    keys_df = store(hashed_df.select("lang", "lot").distinct())
    # Downsample each language by hash to just above the limit, so no window partition holds an entire language.
    with_counts_df = skew_join(keys_df, keys_df.groupBy("lang").count(), "lang")
    downsampled_df = with_counts_df.where(
        pmod("lot", "count") < 1.25 * limit + 30
    ).drop("count")
    sample_rank = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    sampled_keys_df = store(
        downsampled_df.withColumn("place", sample_rank).where(col("place") <= limit)
    )
    sampled_df = (
        skew_join(hashed_df, sampled_keys_df, ["lang", "lot"])
        .drop("lot")
        .dropDuplicates(["lang", "place"])
    )
    return sampled_df.mapInArrow(
        vectorise, "lang string, place int, features binary, weights binary"
    )


def _fit_spherical_kmeans(
    sample: pa.Table, n_clusters: int, max_iter: int = 20
) -> pa.Table:
    """Run spherical k-means on one language's sample, initialising clusters by quantile of distinct n-gram count."""
    sample = sample.sort_by("place")
    features = [
        np.frombuffer(value, np.uint32) for value in sample["features"].to_pylist()
    ]
    active_features = np.flatnonzero(np.bincount(np.concatenate(features)))
    vectors = np.zeros((len(sample), len(active_features)), np.float32)
    for vector, indices, weights in zip(
        vectors, features, sample["weights"].to_pylist()
    ):
        vector[np.searchsorted(active_features, indices)] = np.frombuffer(
            weights, np.float32
        )
    assignments = (
        np.argsort(np.argsort(list(map(len, features)), kind="stable"))
        * n_clusters
        // len(sample)
    )
    for _ in range(max_iter):
        sums = (np.unique(assignments)[:, None] == assignments).astype(
            np.float32
        ) @ vectors
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        assignments, prev_assignments = (vectors @ centres.T).argmax(
            axis=1
        ), assignments
        if (assignments == prev_assignments).all():
            break
    centroids = np.zeros((len(centres), _NUM_FEATURES), np.float32)
    centroids[:, active_features] = centres
    return pa.table(
        {
            "lang": sample["lang"][:1],
            "centroids": [[row.tobytes() for row in centroids]],
        }
    )


def _compute_rejection_radii(
    class_stats: Mapping[int, tuple[float, int]],
) -> list[float]:
    """Return each length class's radius, smoothed towards that of the next shorter class and weighted by text count."""
    radii = [MAX_RADIUS]
    for length_class in range(1, LENGTH_CLASSES):
        raw_radius, n_texts = class_stats.get(length_class, (0, 0))
        radii.append(
            (n_texts * min(raw_radius, MAX_RADIUS) + PRIOR_TEXT_COUNT * radii[-1])
            / (n_texts + PRIOR_TEXT_COUNT)
        )
    return radii


def _with_predictions(rows: DataFrame, text: str, model: LanguageModel) -> DataFrame:
    """Add the nearest-centroid ``verdict``. Rows are materialised between blocks to hold only one block in memory."""
    for block_index in range(model.blocks):
        broadcast_block = rows.sparkSession.sparkContext.broadcast(
            (model.idf, *model.block(block_index))
        )
        prediction = _predict_nearest_centroid(text, broadcast_block)
        rows = rows.withColumn(
            "verdict", least("verdict", prediction) if block_index else prediction
        )
        if block_index + 1 < model.blocks:
            rows = store(rows)
            broadcast_block.destroy()
    return rows


def _predict_nearest_centroid(text_col: str, shared: Broadcast) -> Column:
    def predict(text: str) -> tuple[float, str, int, bool]:
        idf, centroids, languages, radii = shared.value
        features, weights, n_letters = _tfidf_vector(text, idf)
        if not (n_letters and languages):
            return math.inf, UNDETERMINED, 0, not n_letters
        distances = (
            np.maximum(1 - weights @ centroids.take(features, axis=0), 0)
            .astype(float)
            .round(6)
        )
        nearest = distances.argmin()
        length_class = n_letters.bit_length()
        return (
            distances[nearest],
            languages[nearest],
            length_class,
            distances[nearest] > radii[nearest][length_class],
        )

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_batch(texts: pa.Array) -> pa.Array:
        release_memory()
        field_types = {
            "distance": pa.float64(),
            "lang_pred": pa.string(),
            "length_class": pa.int64(),
            "rejected": pa.bool_(),
        }
        return pa.array(list(map(predict, decode_texts(texts))), pa.struct(field_types))

    # Mark the UDF nondeterministic, or Spark would inline it into every filter on its result and score each text twice.
    return predict_batch.asNondeterministic()(text_col)
