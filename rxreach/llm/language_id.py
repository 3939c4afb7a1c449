"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are fitted on a bounded sample using
follow-the-regularised-leader (FTRL) with L1 and L2 penalties (McMahan et al., "Ad click prediction", KDD 2013): in
every epoch each shard of the sample trains from the broadcast state, and Spark averages the updates. A held-out part
of the sample is then used to calibrate the output probabilities by temperature scaling.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    lit,
    pmod,
    xxhash64,
)

from rxreach.llm.texts import keyed_bytes, text_or_empty
from rxreach.llm.workspace import save
from rxreach.operators.joins import create_local_table
from rxreach.scratch import Staged

UNDETERMINED = "und"

MAX_WEIGHTS = 2**26
SHARD_ROWS = 1000
CHUNK_CHARS = 2**20
CALIBRATION_SHARE = 0.2
# Languages with fewer documents need all of them for training, so none are held out for calibration.
LEAST_ROWS_TO_CALIBRATE = 20
TEMPERATURES = 2 ** np.linspace(-5, 4, 145)


@dataclass(frozen=True)
class LanguageSettings:
    """Model hyperparameters. ``sample_per_language`` limits the labelled rows used for training and calibration."""

    sample_per_language: int = 4000
    longest_ngram: int = 3
    feature_bits: int = 18
    epochs: int = 3
    alpha: float = 0.3
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.1


def _decode_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    return (text.as_py().decode(errors="replace") for text in texts)


def ngram_counts(
    text: str, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed character n-gram features of the lowercased text and their counts."""
    padded = f" {text.lower()} "

    def hash_chunk_ngrams(start: int) -> np.ndarray:
        chunk = padded[start : start + CHUNK_CHARS + settings.longest_ngram - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        hashes = np.ones(len(code_points) + 1, np.uint32)
        hashes_by_length = []
        for offset in range(settings.longest_ngram):
            hashes = (
                (hashes ^ (hashes >> 15))[:-1] + code_points[offset:]
            ) * np.uint32(0x9E3779B1)
            hashes_by_length.append(hashes[:CHUNK_CHARS])
        return np.concatenate(hashes_by_length) >> (32 - settings.feature_bits)

    if len(padded) <= CHUNK_CHARS:
        features, counts = np.unique(hash_chunk_ngrams(0), return_counts=True)
        return features.astype(np.intp), counts
    starts = range(0, len(padded), CHUNK_CHARS)
    counts = sum(
        np.bincount(hash_chunk_ngrams(start), minlength=2**settings.feature_bits)
        for start in starts
    )
    return np.flatnonzero(counts), counts[counts > 0]


def _tf_idf(
    text: str, idf: np.ndarray, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    features, counts = ngram_counts(text, settings)
    values = (1 + np.log(counts.astype(np.float32))) * idf[features]
    return features, values / np.sqrt(values @ values)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


def _compute_ftrl_weights(state: np.ndarray, settings: LanguageSettings) -> np.ndarray:
    """Return the weights that minimise the cumulative regularised loss. The L1 penalty keeps most at exactly zero."""
    grad_sums, squared_grad_sums = state
    thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - settings.l1, 0)
    return -thresholded / (
        (settings.beta + np.sqrt(squared_grad_sums)) / settings.alpha + settings.l2
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` has shape ``(features, languages)`` and at most ``MAX_WEIGHTS`` entries."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float
    settings: LanguageSettings

    def prediction(self, spark: SparkSession) -> Column:
        """Return a ``lang_pred, score`` struct column with the prediction for the ``text`` column."""
        broadcast_params = spark.sparkContext.broadcast((self.idf, self.weights))
        languages = self.languages
        temperature = self.temperature
        settings = self.settings

        def classify_text(text: str) -> tuple[str, float]:
            if not (languages and any(map(str.isalpha, text))):
                return UNDETERMINED, 0.0
            idf, weights = broadcast_params.value
            features, values = _tf_idf(text, idf, settings)
            log_probs = _log_softmax(
                (values @ weights.take(features, axis=0)).astype(float) / temperature
            )
            return languages[log_probs.argmax()], math.exp(log_probs.max())

        @arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
            return pa.array(
                [classify_text(text) for text in _decode_texts(texts)], result_type
            )

        return predict(text_or_empty().cast("binary"))


def _compute_idf(
    labelled_docs: DataFrame, rows: int, settings: LanguageSettings
) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(2**settings.feature_bits, np.int64)
        for batch in batches:
            for text in _decode_texts(batch["text"]):
                doc_counts[ngram_counts(text, settings)[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "docs": doc_counts[doc_counts > 0]}
        )

    partial_counts = labelled_docs.select("text").mapInArrow(
        count_doc_freqs, "feature long, docs long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("docs").alias("docs")).toArrow()
    )
    doc_freqs = np.zeros(2**settings.feature_bits)
    doc_freqs[totals["feature"].to_numpy()] = totals["docs"].to_numpy()
    return (1 + np.log((1 + rows) / (1 + doc_freqs))).astype(np.float32)


def _sample_by_language(
    labelled_docs: DataFrame, rows_by_language: dict[str, int], limit: int
) -> Staged:
    """Sample up to about ``limit`` rows per language by ``doc_id`` hash, as ``label, draw, calibrates, text``."""
    sampling_rates = [
        (
            language,
            label,
            min(limit / num_rows, 1.0),
            CALIBRATION_SHARE * (num_rows >= LEAST_ROWS_TO_CALIBRATE),
        )
        for label, (language, num_rows) in enumerate(rows_by_language.items())
    ]
    lookup = create_local_table(
        labelled_docs.sparkSession,
        sampling_rates,
        "lang string, label int, rate double, aside double",
    )
    scaled_hash = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52 / col("rate")
    sample = (
        labelled_docs.join(broadcast(lookup), "lang")
        .withColumn("draw", scaled_hash)
        .where("draw < 1")
    )
    return save(
        sample.selectExpr("label", "draw", "draw < aside AS calibrates", "text"),
        aside=count_if("calibrates"),
    )


def _run_epoch(
    examples: DataFrame,
    shards: int,
    state: np.ndarray,
    idf: np.ndarray,
    settings: LanguageSettings,
) -> None:
    """Run one FTRL epoch, adding the mean shard update to ``state`` (gradient and squared-gradient sums) in place."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast((state, idf))

    def train_shard(shard: pa.Table) -> pa.Table:
        initial_state, idf = broadcast_state.value
        local_state = initial_state.copy()
        shard = shard.sort_by(
            [("draw", "ascending"), ("text", "ascending"), ("label", "ascending")]
        )
        for text, label in zip(
            _decode_texts(shard["text"]), shard["label"].to_pylist(), strict=True
        ):
            features, values = _tf_idf(text, idf, settings)
            active_state = local_state.take(features, axis=1)
            weights = _compute_ftrl_weights(active_state, settings)
            errors = np.exp(_log_softmax(values @ weights))
            errors[label] -= 1
            gradient = np.outer(values, errors)
            squared_grad_sums = active_state[1] + gradient**2
            sigma = (
                np.sqrt(squared_grad_sums) - np.sqrt(active_state[1])
            ) / settings.alpha
            local_state[:, features] = (
                active_state[0] + gradient - sigma * weights,
                squared_grad_sums,
            )
        deltas = (local_state - initial_state).reshape(2, -1)
        indices = np.flatnonzero(deltas.any(axis=0))
        return pa.table(
            {
                "cell": indices,
                "gradients": deltas[0, indices],
                "squares": deltas[1, indices],
            }
        )

    sharded = examples.withColumn("shard", pmod(xxhash64("draw"), lit(shards))).groupBy(
        "shard"
    )
    shard_updates = sharded.applyInArrow(
        train_shard, "cell long, gradients float, squares float"
    )
    totals = (
        shard_updates.groupBy("cell")
        .agg(F.sum("gradients"), F.sum("squares"))
        .toArrow()
    )
    indices, *deltas = (column.to_numpy() for column in totals.columns)
    broadcast_state.unpersist()
    state.reshape(2, -1)[:, indices] += np.array(deltas) / shards


def _fit_temperature(examples: DataFrame, rows: int, model: LanguageModel) -> float:
    """Return the temperature that minimises log loss.

    Label smoothing keeps it from collapsing toward zero when every example is classified correctly.
    """
    broadcast_params = examples.sparkSession.sparkContext.broadcast(
        (model.idf, model.weights)
    )
    settings = model.settings
    label_smoothing = 1 / (rows + 2)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, weights = broadcast_params.value
        loss = np.zeros(len(TEMPERATURES))
        for batch in batches:
            for text, label in zip(
                _decode_texts(batch["text"]), batch["label"].to_pylist(), strict=True
            ):
                features, values = _tf_idf(text, idf, settings)
                log_probs = _log_softmax(
                    values @ weights[features] / TEMPERATURES[:, None]
                )
                loss -= (1 - label_smoothing) * log_probs[
                    :, label
                ] + label_smoothing * log_probs.mean(axis=1)
        yield pa.record_batch({"temperature": TEMPERATURES, "loss": loss})

    totals = (
        examples.mapInArrow(compute_losses, "temperature double, loss double")
        .groupBy("temperature")
        .sum("loss")
    )
    return min((loss, temperature) for temperature, loss in totals.collect())[1]


def train_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``. Rows with a null ``lang`` are ignored; duplicate rows are kept."""
    labelled_docs = keyed_bytes(docs, col("lang").cast("string")).where(
        "lang IS NOT NULL"
    )
    num_features = 2**settings.feature_bits
    rows_by_language = dict(
        sorted(
            labelled_docs.groupBy("lang").count().take(MAX_WEIGHTS // num_features + 1)
        )
    )
    if len(rows_by_language) * num_features > MAX_WEIGHTS:
        raise ValueError(
            f"more than {MAX_WEIGHTS // num_features} languages need fewer than {num_features} features"
        )

    idf = _compute_idf(labelled_docs, sum(rows_by_language.values()), settings)
    sample = _sample_by_language(
        labelled_docs, rows_by_language, settings.sample_per_language
    )
    shards = math.ceil((sample.rows - sample.totals["aside"]) / SHARD_ROWS)
    state = np.zeros((2, num_features, len(rows_by_language)), np.float32)
    for _ in range(settings.epochs if shards else 0):
        _run_epoch(sample.frame.where("NOT calibrates"), shards, state, idf, settings)

    model = LanguageModel(
        list(rows_by_language),
        idf,
        _compute_ftrl_weights(state, settings),
        1.0,
        settings,
    )
    if num_held_out := sample.totals["aside"]:
        model = replace(
            model,
            temperature=_fit_temperature(
                sample.frame.where("calibrates"), num_held_out, model
            ),
        )
    sample.drop()
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` per row: the most likely language given only the text, and its probability.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model had no training data.
    Ties are broken by language label in code point order. No shuffle is required.
    """
    predictions = docs.where("doc_id IS NOT NULL").select(
        "doc_id", model.prediction(docs.sparkSession).alias("best")
    )
    return predictions.select("doc_id", "best.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, least_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose predicted language has a probability of at least ``least_score``, preserving all columns."""
    if least_score <= 0:
        raise ValueError(
            "least_score must be above 0, the score of a text without a language"
        )
    return docs.where("doc_id IS NOT NULL").where(
        model.prediction(docs.sparkSession)["score"] >= least_score
    )
