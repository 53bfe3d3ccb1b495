"""Language identification using unigram models that sum over all segmentations of a text.

All languages share a fixed vocabulary of subword pieces, and each has its own piece probabilities.
The likelihood of a text is the product of its piece probabilities, summed over all segmentations.
The forward algorithm computes that sum, and expectation maximization (EM) with the
forward-backward algorithm fits the probabilities.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    Batches,
    chunk_bounds,
    map_batches,
    map_texts,
    sanitize_text,
)
from tallyhouse.llm.lattice import at_first_space, vocabulary_for
from tallyhouse.llm.staging import unwrap_record, workspace, wrap_record
from tallyhouse.llm.words import WordCache, split_words

UNDETERMINED = "und"

# Pseudocount added to every piece so that none has zero probability in any language.
_SMOOTHING = 0.05
# Maximum number of word scores, across all languages, that a task holds in memory at once.
_SCORES_PER_STEP = 1 << 24

_WORD_SCHEMA = pa.schema(
    {"language": pa.int32(), "word": pa.string(), "weight": pa.int64()}
)
_PIECE_COUNT_SCHEMA = pa.schema(
    {"language": pa.int32(), "piece": pa.int64(), "uses": pa.float64()}
)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercase words with their leading spaces, and each text's offsets into them."""
    normalized = pc.replace_substring(pc.utf8_lower(texts.cast(pa.string())), "\n", " ")
    return split_words(pc.binary_join_element_wise("", normalized, " "), at_first_space)


def _score_words(
    vocabulary_file: str, log_probs: np.ndarray, words: pa.Array
) -> pa.Array:
    scores = vocabulary_for(vocabulary_file).lattice(words).log_likelihoods(log_probs)
    return pa.FixedSizeListArray.from_arrays(
        scores.astype("f4").ravel(), log_probs.shape[1]
    )


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and a piece-by-language matrix of log probabilities."""

    vocabulary_file: str
    languages: Sequence[str]
    log_priors: np.ndarray
    log_probs: np.ndarray

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(partial(_score_words, self.vocabulary_file, self.log_probs))

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a text-by-language matrix of log likelihoods.

        Pieces never cross word boundaries, so a text's score is the sum of its word scores.
        """
        totals = np.zeros((len(texts), len(self.languages)))
        for start, stop in chunk_bounds(texts, _SCORES_PER_STEP // len(self.languages)):
            words, bounds = _split_words(texts[start:stop])
            scores = (
                self._memo(words).flatten().to_numpy().reshape(-1, len(self.languages))
            )
            totals[start:stop] = np.add.reduceat(scores, bounds[:-1], dtype=float)
        return totals

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most probable ``language`` and its posterior ``probability``."""
        best_idx = np.full(len(texts), len(self.languages))
        probability = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            joint = self.log_likelihoods(texts.filter(has_letter)) + self.log_priors
            best_idx[has_letter] = joint.argmax(axis=1)
            probability[has_letter] = 1 / np.exp(
                joint - joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        language = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays(
            [language, probability], ["language", "probability"]
        )


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        for start, stop in chunk_bounds(batch["text"]):
            words, bounds = _split_words(batch["text"][start:stop])
            languages = np.repeat(
                batch["language"][start:stop].to_numpy(), np.diff(bounds)
            )
            pairs = pa.table({"language": languages, "word": words})
            grouped = pairs.group_by(pairs.column_names, use_threads=False)
            word_counts = grouped.aggregate([([], "count_all")]).rename_columns(
                _WORD_SCHEMA.names
            )
            yield from word_counts.cast(_WORD_SCHEMA).to_batches()


def _compute_expected_counts(
    vocabulary_file: str, log_probs: Broadcast, batches: Batches
) -> Batches:
    counts = np.zeros(log_probs.value.shape)
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            lang_batch = batch.filter(pc.equal(batch["language"], language))
            lattice = vocabulary_for(vocabulary_file).lattice(
                lang_batch["word"].cast(pa.string())
            )
            weights = lang_batch["weight"].to_numpy()
            counts[:, language] += lattice.expected_uses(
                log_probs.value[:, language], weights
            )
    piece, language = np.nonzero(counts)
    yield pa.record_batch(
        [language.astype(np.int32), piece, counts[piece, language]], _PIECE_COUNT_SCHEMA
    )


def _reestimate_log_probs(
    words: DataFrame, vocabulary_file: str, log_probs: np.ndarray
) -> np.ndarray:
    log_probs_bc = words.sparkSession.sparkContext.broadcast(log_probs)
    counts_df = map_batches(
        words,
        partial(_compute_expected_counts, vocabulary_file, log_probs_bc),
        _PIECE_COUNT_SCHEMA,
    )
    totals = counts_df.groupBy("piece", "language").agg(F.sum("uses")).toArrow()
    log_probs_bc.unpersist()
    piece, language, expected_counts = (column.to_numpy() for column in totals.columns)
    counts = np.full(log_probs.shape, _SMOOTHING)
    counts[piece, language] += expected_counts
    return np.log(counts / counts.sum(axis=0))


def train_language_model(
    labelled_df: DataFrame,
    vocabulary_file: str,
    text_col: str = "text",
    label_col: str = "lang",
    docs_per_language: int = 2_000,
    iterations: int = 3,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit each language's piece probabilities on a bounded sample of full documents.

    Rows with a null label or text are ignored; if no rows remain, the model has no languages.
    Sampled texts are deduplicated. Priors are the language frequencies across all labelled rows.

    Args:
        vocabulary_file: Path to a SentencePiece model that every executor can read. Only its list
            of pieces is used.
        docs_per_language: Expected number of documents per language, sampled by text hash.
        max_languages: Maximum number of distinct labels, which bounds the size of the broadcast
            model. Exceeding it raises ``ValueError``.
    """
    df = labelled_df.select(
        F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text")
    )
    df = df.filter(F.col("label").isNotNull() & F.col("text").isNotNull())
    label_counts = dict(
        sorted(df.groupBy("label").count().limit(max_languages + 1).collect())
    )
    if len(label_counts) > max_languages:
        raise ValueError(f"{label_col} has more than {max_languages} values")
    vocab_size = len(vocabulary_for(vocabulary_file).pieces)
    log_probs = np.full((vocab_size, len(label_counts)), -np.log(vocab_size))
    if not label_counts:
        return LanguageModel(vocabulary_file, [], np.zeros(0), log_probs)

    language = (F.array_position(F.lit(list(label_counts)), F.col("label")) - 1).cast(
        "int"
    )
    hash_bucket = F.pmod(
        F.xxhash64("text"), F.get(F.lit(list(label_counts.values())), language)
    )
    sample = df.filter(hash_bucket < docs_per_language).select(
        language.alias("language"), sanitize_text("text").alias("text")
    )
    with workspace(labelled_df.sparkSession) as scratch:
        grouped = map_batches(sample.distinct(), _count_words, _WORD_SCHEMA).groupBy(
            "language", "word"
        )
        words = scratch.checkpoint(grouped.agg(F.sum("weight").alias("weight")))
        for _ in range(iterations):
            log_probs = _reestimate_log_probs(words, vocabulary_file, log_probs)
    log_priors = np.log(
        np.array(list(label_counts.values())) / sum(label_counts.values())
    )
    return LanguageModel(vocabulary_file, list(label_counts), log_priors, log_probs)


def _with_prediction(docs: DataFrame, model: LanguageModel, text_col: str) -> DataFrame:
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    schema = "struct<language: string, probability: double>"
    return wrap_record(
        docs,
        found=map_texts(
            docs, text_col, lambda texts: model_bc.value.predict(texts), schema
        ),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, based only on the full text.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the
    model has no languages. Ties are broken by language name. Rows are processed independently
    without a shuffle. Other columns are preserved, except that output columns overwrite any with
    the same name.
    """
    predictions = _with_prediction(docs, model, text_col)
    return unwrap_record(
        predictions, lang_pred=F.col("found.language"), score=F.col("found.probability")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep documents predicted to be in one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all languages in the model.
    """
    is_allowed = F.col("found.language").isin(
        list(model.languages if languages is None else languages)
    )
    is_confident = F.col("found.probability") >= min_score
    return unwrap_record(
        _with_prediction(docs, model, text_col).filter(is_allowed & is_confident)
    )
