"""Toxicity scoring with a convolutional text classifier (Kim, 2014) over hashed word embeddings.

Each word vector is the sum of the embeddings of the word's hash and its prefix hashes, so unseen inflections share
features with their stem. Convolution filters of several widths are max-pooled over the whole text, so a single
insult counts as much in a long text as in a short one. Thresholds are calibrated per language. The language is
detected from the text, so a score depends only on the text.

Training processes all labelled texts on the executors. Data collected to the driver is bounded by the network size.
"""

from collections.abc import Iterator, Sequence
from copy import deepcopy
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.arrays import mix64, sizes_to_offsets, concat_ranges
from flowsieve.llm.corpus import (
    batch_slices,
    eager_shuffle_cleanup,
    text_or_empty,
    with_arrow_columns,
)
from flowsieve.llm.examples import Batch, Examples
from flowsieve.llm.learning import Adam, sigmoid
from flowsieve.llm.stop_words import LANGUAGES, detect_languages
from flowsieve.llm.words import NOT_ALPHANUMERIC, Words
from flowsieve.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_STEM_BYTES = (4, 5, 6, 8)
_FEATURES_PER_WORD = 1 + len(_STEM_BYTES)
_MIN_FEATURE_TEXTS = 3
_MIN_PHRASE_LIFT = 3
_TEXTS_PER_STEP = 32
_CALIBRATION_SHARE = 0.25
_LOGIT_SHIFTS = np.linspace(-6, 6, 121)

# Thai, kana and Han have no spaces, so each character is tokenized as a word and the wider filters capture n-grams.
_UNSPACED_SCRIPTS = "[\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff]"
# Non-ASCII Unicode blocks for punctuation, symbols and emoji.
_SYMBOLS = "[\u0080-\u00bf\u2000-\u2bff\u3000-\u303f\uff01-\uff0f\U0001f000-\U0001faff]"


@dataclass(frozen=True)
class NetworkConfig:
    """Hyperparameters for the network size and the number of training epochs."""

    buckets: int = 1 << 15
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 4
    epochs: int = 3

    def __post_init__(self) -> None:
        if self.dimensions < 3 or self.filters_per_width < 2:
            raise ValueError(
                "words and phrases need at least three dimensions and two filters per width"
            )


@dataclass(frozen=True)
class Network:
    """CNN parameters. ``owners`` holds the feature hash assigned to each embedding bucket. Other hashes map to a
    final all-zero row, so a hash collision cannot make a non-toxic word look toxic."""

    owners: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    filter_biases: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            self.embeddings,
            *self.filters,
            self.filter_biases,
            self.output,
            self.bias,
        ]

    def rows(self, features: np.ndarray) -> np.ndarray:
        buckets = (features % len(self.owners)).astype(
            np.min_scalar_type(len(self.owners))
        )
        return np.where(
            self.owners.take(buckets) == features, buckets, len(self.owners)
        )

    def log_odds(self, rows: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        _, _, feature_maps, offsets = self._respond(rows, word_counts)
        return (
            self._pool(feature_maps, offsets)[1].astype(float) @ self.output + self.bias
        )

    def gradients(
        self,
        rows: np.ndarray,
        word_counts: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray | float = 1,
    ) -> list[np.ndarray]:
        """Return mean log loss gradients in ``weights`` order. Only windows selected by max pooling contribute."""
        padded, embedded, feature_maps, offsets = self._respond(rows, word_counts)
        maxima, pooled = self._pool(feature_maps, offsets)
        is_max = feature_maps == np.repeat(maxima, np.diff(offsets), axis=1)
        argmax = np.maximum.reduceat(
            is_max * np.arange(offsets[-1]), offsets[:-1], axis=1
        ).T
        errors = (
            sample_weights
            * (sigmoid(pooled @ self.output + self.bias) - labels)
            / len(labels)
        )
        deltas = np.outer(errors, self.output) * (pooled > 0)

        embedding_grad = np.zeros_like(self.embeddings)
        filter_grads = []
        n_banks = len(self.filters)
        for bank, starts, delta in zip(
            self.filters,
            np.hsplit(argmax, n_banks),
            np.hsplit(deltas, n_banks),
            strict=True,
        ):
            positions = starts[:, None, :] + np.arange(len(bank))[:, None]
            filter_grads.append(np.einsum("tf,twfd->wfd", delta, embedded[positions]))
            _scatter_add(
                embedding_grad, padded[:, positions], delta[:, None, :, None] * bank
            )
        embedding_grad[-1] = 0
        return [
            embedding_grad,
            *filter_grads,
            deltas.sum(axis=0),
            errors @ pooled,
            errors.sum(keepdims=True),
        ]

    def _respond(
        self, rows: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Convolve each filter over all word positions. Zero padding stops windows from spanning two texts."""
        max_width = max(map(len, self.filters))
        offsets = sizes_to_offsets(word_counts + 2 * max_width)
        padded = np.full(
            (len(rows), offsets[-1] + max_width), len(self.owners), dtype=np.int32
        )
        padded[:, concat_ranges(offsets[:-1] + max_width, word_counts)] = rows
        embedded = sum(self.embeddings.take(feature, axis=0) for feature in padded)
        feature_maps = [
            sum(
                taps @ embedded[shift : shift + offsets[-1]].T
                for shift, taps in enumerate(bank)
            )
            for bank in self.filters
        ]
        return padded, embedded, np.concatenate(feature_maps), offsets

    def _pool(
        self, feature_maps: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        maxima = np.maximum.reduceat(feature_maps, offsets[:-1], axis=1)
        return maxima, np.maximum(maxima.T + self.filter_biases, 0)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network with a log-odds toxicity threshold for each entry in ``LANGUAGES``."""

    network: Network
    thresholds: np.ndarray

    def judge(self, texts: pa.Array) -> Sequence:
        words, features = _extract_features(texts)
        languages = detect_languages(features[0], words.offsets)
        scores = sigmoid(
            self.network.log_odds(self.network.rows(features), words.counts)
            - self.thresholds[languages]
        )
        return (
            scores,
            (scores >= 0.5).astype(np.int32),
            pa.array(LANGUAGES).take(languages),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score``, ``predicted`` and ``language`` columns without a shuffle.

    Scores are shifted so that 0.5 is the threshold for the text's language. Null texts are scored as empty strings,
    long texts are not truncated, and identical texts get the same score.
    """
    return with_arrow_columns(
        docs,
        model.judge,
        "score DOUBLE, predicted INT, language STRING",
        text_or_empty(),
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, shape: NetworkConfig = NetworkConfig()
) -> ToxicityModel:
    """Train on all documents with a ``label`` in ``labels`` (1 is toxic). Near-duplicates share a total weight of 1.

    Thresholds are calibrated on a holdout set using a preliminary network; the final network trains on all texts.
    If there are no toxic examples, or no labels at all, the model never predicts a text to be toxic.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        examples = Examples.store(docs, labels)
        is_holdout = (
            F.pmod(F.xxhash64("minhash"), F.lit(100)) < 100 * _CALIBRATION_SHARE
        )
        train, holdout = (
            Examples.of(examples.rows.where(condition))
            for condition in (~is_holdout, is_holdout)
        )
        losses = holdout.sum_over_shards(
            partial(_compute_calibration_losses, _fit(train, shape)),
            len(LANGUAGES) * len(_LOGIT_SHIFTS),
        )
        return ToxicityModel(_fit(examples, shape), _select_best_shifts(losses))


def calibrate(network: Network, texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Compute a network's per-language thresholds from in-memory labelled texts."""
    batches = (
        Batch(texts[span], labels[span], np.ones_like(labels[span]))
        for span in batch_slices(texts)
    )
    return _select_best_shifts(_compute_calibration_losses(network, batches))


def _words(texts: pa.Array) -> Words:
    spaced = pc.replace_substring_regex(
        texts, f"({_UNSPACED_SCRIPTS})|{_SYMBOLS}", r" \1 "
    )
    return Words.of(pc.utf8_lower(spaced), NOT_ALPHANUMERIC)


def _extract_features(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the lowercased words and a hash matrix with one row for whole words and one per stem length."""
    words = _words(texts)
    prefixes = words.heads()
    return words, np.stack(
        [
            words.hashes(),
            *(mix64((prefixes << 64 - 8 * size) + size) for size in _STEM_BYTES),
        ]
    )


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``np.add.at(table, rows, values)`` via its fast path, which requires flat arrays of the same dtype."""
    indices = rows[..., None] * table.shape[1] + np.arange(table.shape[1])
    np.add.at(
        table.reshape(-1),
        indices.ravel(),
        np.broadcast_to(values.astype(table.dtype), indices.shape).ravel(),
    )


def _fit(examples: Examples, shape: NetworkConfig) -> Network:
    """Train a copy of the network on each shard and average the parameters every epoch (McDonald et al., 2010)."""
    network = _initialize_network(
        *_select_bucket_features(examples, shape.buckets),
        shape,
        np.random.default_rng(0),
    )
    if not examples.positive:
        network.output[:] = 0
        return network
    _initialize_phrase_filters(network, examples)
    offsets = sizes_to_offsets([param.size for param in network.weights])
    for epoch in range(shape.epochs):
        updates = (
            examples.sum_over_shards(partial(_descend, network, epoch), offsets[-1])
            / examples.weight
        )
        for param, update in zip(
            network.weights, np.split(updates, offsets[1:-1]), strict=True
        ):
            param += update.reshape(param.shape)
    return network


def _descend(start: Network, epoch: int, batches: Iterator[Batch]) -> np.ndarray:
    """Train on a shard for one epoch and return the parameter update, scaled by the shard's total sample weight."""
    network, encoded = deepcopy(start), []
    for batch in batches:
        words, features = _extract_features(batch.texts)
        encoded.append(
            (network.rows(features), words.counts, batch.labels, batch.weights)
        )
    rows, word_counts, labels, weights = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*encoded, strict=True)
    )
    offsets = sizes_to_offsets(word_counts)
    optimizer = Adam(network.weights, rate=0.01)
    order = np.random.default_rng(epoch).permutation(len(labels))
    for minibatch in np.array_split(order, -(-len(order) // _TEXTS_PER_STEP)):
        minibatch_rows = rows[
            :, concat_ranges(offsets[minibatch], word_counts[minibatch])
        ]
        optimizer.step(
            network.gradients(
                minibatch_rows,
                word_counts[minibatch],
                labels[minibatch],
                weights[minibatch],
            )
        )
    return weights.sum() * np.concatenate(
        list(map(np.subtract, network.weights, start.weights)), axis=None
    )


def _select_bucket_features(
    examples: Examples, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select at most one feature per hash bucket and return the feature hashes and their lifts.

    Features must meet a minimum document frequency. They are ranked by absolute lift, with frequency deciding
    near-ties.
    """

    def extract_features_per_text(texts: pa.Array) -> list[np.ndarray]:
        words, features = _extract_features(texts)
        return np.hsplit(features, words.offsets[1:-1])

    feature_counts = examples.tally(extract_features_per_text, _MIN_FEATURE_TEXTS)
    key = F.col("key")
    unsigned_bucket = F.pmod(
        F.when(key < 0, key + 2**64 % n_buckets).otherwise(key), F.lit(n_buckets)
    )
    candidate = F.struct(
        F.abs("lift") + F.col("in_all") / max(examples.weight, 1), "key", "lift"
    )
    by_bucket = feature_counts.withColumn(
        "lift", _lift(examples, feature_counts.count())
    ).groupBy(unsigned_bucket)
    selected = (
        by_bucket.agg(F.max(candidate).alias("owner"))
        .select("owner.key", "owner.lift")
        .toArrow()
    )
    return selected["key"].to_numpy().view(np.uint64), selected["lift"].to_numpy()


def _lift(examples: Examples, n_features: int) -> Column:
    """Compute a feature's lift from its counts: the increase in the smoothed log odds of toxicity.

    The lift shrinks towards 0 unless it is more significant than the best expected by chance among ``n_features``.
    """
    prior = (examples.positive + 1) / (examples.weight + 2)
    n_total = F.col("in_all")
    n_toxic = F.col("in_positive")
    classes = ((n_toxic, prior), (n_total - n_toxic, 1 - prior))
    log_toxic, log_non_toxic = (F.log1p(n / p) for n, p in classes)
    log_likelihood_ratio = sum(
        F.when(n > 0, n * F.log(n / (n_total * p))).otherwise(0) for n, p in classes
    )
    return (log_toxic - log_non_toxic) / (
        1 + (1 + n_features) * F.exp(-log_likelihood_ratio)
    )


def _initialize_network(
    features: np.ndarray,
    lifts: np.ndarray,
    shape: NetworkConfig,
    rng: np.random.Generator,
) -> Network:
    """Initialize small random weights, then set the first filter of each width to read the feature lifts.

    Max pooling passes gradients to one window per text, so a purely random initialization would need far more data.
    """

    def sample_normal(*size: int) -> np.ndarray:
        return rng.normal(0, 0.05, size).astype(np.float32)

    hashes = np.zeros(shape.buckets, dtype=np.uint64)
    embeddings = sample_normal(shape.buckets + 1, shape.dimensions)
    hashes[features % shape.buckets] = features
    embeddings[features % shape.buckets, 0] = lifts / _FEATURES_PER_WORD
    embeddings[-1] = 0

    filters = [
        sample_normal(width, shape.filters_per_width, shape.dimensions)
        for width in shape.widths
    ]
    for bank in filters:
        bank[:, 0, 0] = 1 / len(bank)
    output = sample_normal(len(filters) * shape.filters_per_width)
    output[0] = 3
    return Network(
        hashes,
        embeddings,
        filters,
        np.zeros_like(output),
        output,
        np.array([-5], dtype=np.float32),
    )


def _initialize_phrase_filters(network: Network, examples: Examples) -> None:
    """Initialize the second filter of each multi-word bank to detect bigrams with far more lift than either word."""
    vocab_size = len(network.embeddings)

    def extract_bigrams_per_text(texts: pa.Array) -> list[np.ndarray]:
        words = _words(texts)
        rows = network.rows(words.hashes()).astype(np.min_scalar_type(vocab_size**2))
        return [
            text_rows[:-1] * vocab_size + text_rows[1:]
            for text_rows in np.split(rows, words.offsets[1:-1])
        ]

    bigram_counts = examples.tally(extract_bigrams_per_text, _MIN_FEATURE_TEXTS)
    bigrams = bigram_counts.withColumns(
        {"first": F.expr(f"key div {vocab_size}"), "second": F.col("key") % vocab_size}
    )
    lift_table = pa.table(
        {
            "row": np.arange(vocab_size - 1),
            "lift": _FEATURES_PER_WORD * network.embeddings[:-1, 0],
        }
    )
    unigram_lifts = bigram_counts.sparkSession.createDataFrame(lift_table)
    for join_key in ("first", "second"):
        bigrams = bigrams.join(
            F.broadcast(unigram_lifts.toDF(join_key, f"{join_key}_alone")), join_key
        )
    is_phrase = (
        _lift(examples, bigram_counts.count())
        > F.greatest("first_alone", "second_alone") + _MIN_PHRASE_LIFT
    )
    first_rows, second_rows = (
        bigrams.where(is_phrase)
        .agg(F.collect_set("first"), F.collect_set("second"))
        .first()
    )
    if not first_rows:
        return
    network.embeddings[first_rows, 1] = network.embeddings[second_rows, 2] = 1
    for bank_index, bank in enumerate(network.filters):
        if len(bank) > 1:
            filter_index = bank_index * bank.shape[1] + 1
            bank[0, 1, 1] = bank[1, 1, 2] = 1
            network.filter_biases[filter_index], network.output[filter_index] = -1, 3


def _compute_calibration_losses(
    network: Network, batches: Iterator[Batch]
) -> np.ndarray:
    """Return the log loss for each language and logit shift as a flat vector."""
    losses = np.zeros((len(LANGUAGES), len(_LOGIT_SHIFTS)))
    for batch in batches:
        words, features = _extract_features(batch.texts)
        margins = (
            network.log_odds(network.rows(features), words.counts)[:, None]
            - _LOGIT_SHIFTS
        )
        log_loss = np.logaddexp(0, np.where(batch.labels[:, None], -margins, margins))
        np.add.at(
            losses,
            detect_languages(features[0], words.offsets),
            batch.weights[:, None] * log_loss,
        )
    return losses.ravel()


def _select_best_shifts(losses: np.ndarray) -> np.ndarray:
    """Return the logit shift that minimizes log loss per language. An L2 penalty keeps it near 0 for small samples."""
    return _LOGIT_SHIFTS[
        (losses.reshape(len(LANGUAGES), -1) + _LOGIT_SHIFTS**2 / 2).argmin(axis=1)
    ]
