"""Language identification using unigram models over a fixed subword vocabulary.

A word's likelihood in a language is the sum, over all its segmentations, of the product of the
subword probabilities, as in Kudo, "Subword regularization" (2018). Only the probabilities are
learned. Texts are lowercased and split on whitespace, and each word is prefixed with a space.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from uuid import UUID, uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
)

from playmart.llm.arrays import flatten_bytes, slice_texts
from playmart.llm.lattice import Lattice, vocabulary
from playmart.llm.tasks import (
    map_batches,
    map_texts,
    get_worker_cached,
    get_shuffle_partitions,
    text_hash_fraction,
)
from playmart.llm.tokens import get_vocab_path
from playmart.llm.word_cache import WordCache
from playmart.operators.rows import with_pushdown_barrier
from playmart.storage.scratch import materialize

UNDETERMINED = "und"

_UNSEEN_MASS = 1e-3
_SLICE_BYTES = 1 << 20
_CACHE_BYTES = 96 << 20
_LATTICE_BYTES = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and a subword-by-language matrix of log probabilities."""

    vocabulary_path: str
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    identity: UUID = field(default_factory=uuid4, init=False)

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log likelihoods with one row per text and one column per language."""
        text_idx, words = _split_words(texts)
        cache_factory = partial(
            WordCache, len(self.languages), np.float64, _CACHE_BYTES
        )
        scores = get_worker_cached(self.identity, cache_factory).look_up(
            *flatten_bytes(words), self._word_scores
        )
        return np.stack(
            [np.bincount(text_idx, column, len(texts)) for column in scores.T], axis=1
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most probable language of each text and its posterior probability."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            log_joint = self.log_likelihoods(texts.filter(has_letter)) + self.log_priors
            mask = has_letter.to_numpy(zero_copy_only=False)
            labels[mask] = np.array(self.languages, object)[log_joint.argmax(axis=1)]
            scores[mask] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang", "score"]
        )

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        scores = [
            lattice.log_likelihoods(self.log_probabilities.take(lattice.pieces, 0))
            for _, lattice in _build_lattices(words, self.vocabulary_path)
        ]
        return np.concatenate(scores)


def fit_languages(
    labelled_df: DataFrame,
    documents_per_language: int = 1000,
    rounds: int = 3,
    vocabulary_path: str | None = None,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` by expectation-maximisation, one Spark job per round.

    Priors use all labelled rows. Subword probabilities are fitted on a deterministic sample of at
    most ``documents_per_language`` distinct, untruncated texts per language. Rows with a null
    ``text`` or ``lang`` are ignored.
    """
    path = vocabulary_path or get_vocab_path("byte_bpe_multi_50k.tiktoken")
    labelled_df = labelled_df.select(
        col("text").cast("string"), col("lang").cast("string")
    ).dropna()
    doc_counts = dict(sorted(labelled_df.groupBy("lang").count().collect()))
    class_sizes = np.array(list(doc_counts.values()), float)
    vocab_size = vocabulary(path).size
    log_probabilities = np.full((vocab_size, len(doc_counts)), -np.log(vocab_size))
    if doc_counts:
        word_counts_df = _count_words(
            _sample(labelled_df, doc_counts, documents_per_language)
        )
        for _ in range(rounds):
            expected_counts = _compute_expected_counts(
                word_counts_df, log_probabilities, path
            )
            frequencies = expected_counts / np.maximum(expected_counts.sum(axis=0), 1)
            log_probabilities = np.log(
                (1 - _UNSEEN_MASS) * frequencies + _UNSEEN_MASS / vocab_size
            )
    return LanguageModel(
        path,
        list(doc_counts),
        np.log(class_sizes / class_sizes.sum()),
        log_probabilities,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, using the full ``text`` as the only input.

    Texts that are null or contain no letters are labelled ``und`` with a score of 0, as are all
    texts if the model has no languages. Ties go to the language that sorts first.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    schema = "struct<lang: string, score: double>"
    prediction = map_texts(
        documents,
        lambda texts: broadcast_model.value.predict(texts),
        schema,
        _SLICE_BYTES,
    )
    return documents.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def keep_identified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.8
) -> DataFrame:
    """Filter to rows whose language score is at least ``min_score``, leaving columns unchanged."""
    scored_df = identify_languages(
        documents.select(struct("*").alias("row"), "text"), model
    )
    return (
        with_pushdown_barrier(scored_df, "score")
        .filter(col("score") >= min_score)
        .select("row.*")
    )


def _split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts into lowercase words. Return each word's text index and the words."""
    word_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    text_idx = pc.list_parent_indices(word_lists)
    words = pc.list_flatten(word_lists)
    non_empty = pc.not_equal(pc.binary_length(words), 0)
    return text_idx.filter(non_empty).to_numpy(), words.filter(non_empty)


def _build_lattices(words: pa.Array, path: str) -> Iterator[tuple[slice, Lattice]]:
    prefixed_words = pc.binary_replace_slice(words, 0, 0, " ")
    for chunk in slice_texts(prefixed_words, _LATTICE_BYTES):
        yield chunk, Lattice(vocabulary(path), *flatten_bytes(prefixed_words[chunk]))


def _sample(
    labelled_df: DataFrame, doc_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per language, taking the smallest hashes.

    The cutoff is computed from about twice that many hashes, to avoid shuffling texts by language.
    """
    language_idx = array_position(lit(list(doc_counts)), col("lang")).cast("int") - 1
    indexed_df = labelled_df.select("text", language_idx.alias("language"))

    def filter_by_hash(thresholds: list[float]) -> DataFrame:
        return indexed_df.filter(
            text_hash_fraction() <= lit(thresholds)[col("language")]
        )

    smallest_hashes = F.slice(
        sort_array(collect_set(text_hash_fraction())), 1, sample_size
    )
    candidates_df = filter_by_hash(
        [2 * sample_size / count for count in doc_counts.values()]
    )
    cutoffs = dict(
        candidates_df.groupBy("language").agg(array_max(smallest_hashes)).collect()
    )
    return filter_by_hash(
        [cutoffs.get(i, 0.0) for i in range(len(doc_counts))]
    ).distinct()


def _count_words(sample_df: DataFrame) -> DataFrame:
    def count_batch_words(batches):
        for batch in batches:
            for chunk in slice_texts(batch["text"], _SLICE_BYTES):
                text_idx, words = _split_words(batch["text"][chunk])
                columns = {
                    "language": batch["language"][chunk].take(text_idx),
                    "word": words,
                }
                grouped = pa.table(columns).group_by(list(columns), use_threads=False)
                yield grouped.aggregate([([], "count_all")]).columns

    partial_counts_df = map_batches(
        sample_df, count_batch_words, "language int, word string, uses long"
    )
    return materialize(
        partial_counts_df.groupBy("language", "word").agg(F.sum("uses").alias("uses"))
    )


def _compute_expected_counts(
    word_counts_df: DataFrame, log_probabilities: np.ndarray, path: str
) -> np.ndarray:
    """Compute expected subword counts per language (E-step). The result has the model's shape."""
    broadcast_log_probs = word_counts_df.sparkSession.sparkContext.broadcast(
        log_probabilities
    )
    shape = log_probabilities.shape

    def accumulate_counts(batches):
        counts = np.zeros(broadcast_log_probs.value.size)
        for batch in batches:
            for chunk, lattice in _build_lattices(batch["word"], path):
                language_idx = batch["language"][chunk].to_numpy()[lattice.words]
                word_counts = batch["uses"][chunk].to_numpy()[lattice.words]
                flat_idx = np.ravel_multi_index((lattice.pieces, language_idx), shape)
                np.add.at(
                    counts,
                    flat_idx,
                    word_counts
                    * lattice.edge_posteriors(broadcast_log_probs.value.take(flat_idx)),
                )
        yield np.flatnonzero(counts), counts[counts > 0]

    repartitioned_df = word_counts_df.repartition(
        min(get_shuffle_partitions(word_counts_df), 2 * shape[1])
    )
    partial_counts_df = map_batches(
        repartitioned_df, accumulate_counts, "cell long, uses double"
    )
    totals = partial_counts_df.groupBy("cell").sum("uses").toArrow()
    expected_counts = np.zeros(shape)
    expected_counts.put(totals[0].to_numpy(), totals[1].to_numpy())
    return expected_counts
