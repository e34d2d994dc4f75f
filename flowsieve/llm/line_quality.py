"""Document quality scoring with a linear-chain conditional random field (Lafferty et al., 2001) over lines.

Each line is labelled good or bad. Its emission score is a linear function of its own features and those of the
previous and next lines, and a learned transition weight rewards adjacent lines with the same label. Forward-backward
gives each line's marginal probability of being good. The document score is their mean, weighted by line length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flowsieve.llm.arrays import (
    as_lists,
    mix64,
    sizes_to_offsets,
    element_row_indices,
    row_sums,
    run_starts,
    concat_ranges,
)
from flowsieve.llm.corpus import batch_slices, text_or_empty, with_arrow_columns
from flowsieve.llm.learning import Adam, SampleLimit, collect_labelled_sample, sigmoid
from flowsieve.llm.stop_words import stop_word_indices
from flowsieve.llm.words import Words, classify_bytes, window_hashes
from flowsieve.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# The fraction of a line in each of these character classes is used as a feature.
_CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#*$%&<>=@^~_\\{}[]",
    b"|\t",
)
_BYTE_TO_CLASS = np.array(
    [
        next((n for n, chars in enumerate(_CHARACTER_CLASSES, 1) if byte in chars), 0)
        for byte in range(256)
    ],
    np.uint8,
)

_PHRASE_WORDS = 4
_DOCUMENTS_PER_CHAIN = 4
_LINES_PER_STEP = 4_000
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class Lines:
    """The non-blank lines of a batch of texts: ``features`` and byte size per line, and line count per text."""

    features: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        words = Words.of(texts)
        line_of_word = np.searchsorted(
            np.flatnonzero(words.data == ord("\n")), words.starts
        )
        offsets = np.append(np.flatnonzero(run_starts(line_of_word)), len(line_of_word))
        starts = words.starts[offsets[:-1]]
        ends = words.ends[offsets[1:] - 1]
        word_counts = np.diff(offsets)
        counts = np.diff(np.searchsorted(offsets, words.offsets))
        sizes = ends - starts

        hashes = Words.of(pc.ascii_lower(texts)).hashes()
        line_indices = element_row_indices(word_counts)
        is_phrase_start = (
            np.arange(len(line_indices)) + _PHRASE_WORDS <= offsets[line_indices + 1]
        )
        word_masks = [
            stop_word_indices(hashes) >= 0,
            ~run_starts(hashes, line_indices),
            _is_duplicate_in_group(hashes, line_indices),
            _is_duplicate_in_group(window_hashes(hashes, _PHRASE_WORDS), line_indices)
            & is_phrase_start,
        ]
        byte_classes = classify_bytes(words.data, _BYTE_TO_CLASS)
        class_positions = (
            np.flatnonzero(byte_classes == index + 1)
            for index in range(len(_CHARACTER_CLASSES))
        )
        ratios = [row_sums(mask, offsets) / word_counts for mask in word_masks]
        ratios += [
            (np.searchsorted(pos, ends) - np.searchsorted(pos, starts)) / sizes
            for pos in class_positions
        ]
        features = [
            *ratios,
            *np.sqrt(ratios),
            np.log(word_counts) / 5,
            np.log(sizes / word_counts) / 2,
            np.isin(words.data[ends - 1], list(b".?\"'")),
            byte_classes[starts] == 1,
            _is_duplicate_in_group(
                row_sums(hashes.view(np.int64), offsets).view(np.uint64),
                element_row_indices(counts),
            ),
            np.ones(len(sizes)),
        ]
        return cls(np.array(features, dtype=np.float32).T, sizes, counts)

    def in_context(self) -> np.ndarray:
        """Concatenate each line's features with the previous and next line's, zero-padded at text boundaries."""
        is_first_line = run_starts(element_row_indices(self.counts))[:, None]
        prev_features = np.where(is_first_line, 0, np.roll(self.features, 1, axis=0))
        next_features = np.roll(np.where(is_first_line, 0, self.features), -1, axis=0)
        return np.hstack([self.features, prev_features, next_features])


@dataclass(frozen=True)
class LineModel:
    """CRF emission ``weights`` for the good label, and the ``agreement`` weight for equal adjacent labels."""

    weights: np.ndarray
    agreement: np.ndarray

    def judge(self, texts: pa.Array) -> Sequence:
        lines = Lines.of(texts)
        probs, _ = chain_marginals(
            lines.in_context() @ self.weights, self.agreement[0], lines.counts
        )
        doc_indices = element_row_indices(lines.counts)
        weighted, total = (
            np.bincount(doc_indices, sizes, len(texts))
            for sizes in (probs * lines.sizes, lines.sizes)
        )
        scores = weighted / np.maximum(total, 1)
        return (
            scores,
            (scores >= 0.5).astype(np.int32),
            as_lists(probs.astype(np.float32), lines.counts),
        )


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Add ``score``, ``predicted`` and ``line_scores`` columns, replacing any existing columns with those names.

    ``line_scores`` holds the probability that each non-blank line is good. A text with no such lines, including a null
    or empty one, scores 0. Texts are never truncated, identical texts get the same score, and no shuffle is needed.
    """
    return with_arrow_columns(
        docs,
        model.judge,
        "score DOUBLE, predicted INT, line_scores ARRAY<FLOAT>",
        text_or_empty(),
    )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimit = SampleLimit(),
    steps: int = 250,
) -> LineModel:
    """Train on a sample, capped by ``bound``, of the documents that have a ``label`` in ``labels`` (1 is good).

    Lines inherit their document's label. Each chain concatenates several documents, so the model sees label
    transitions and learns a finite agreement weight. Without labels, every non-blank text scores 0.5.
    """
    texts, targets = collect_labelled_sample(docs, labels, bound)
    chunks = [Lines.of(texts[batch_slice]) for batch_slice in batch_slices(texts)] or [
        Lines.of(texts)
    ]
    features = np.concatenate([chunk.features for chunk in chunks])
    sizes = np.concatenate([chunk.sizes for chunk in chunks])
    counts = np.concatenate([chunk.counts for chunk in chunks])
    model = LineModel(np.zeros(3 * features.shape[1]), np.zeros(1))
    if not len(features):
        return model

    optimizer = Adam([model.weights, model.agreement], rate=0.15)
    rng = np.random.default_rng(0)
    starts = sizes_to_offsets(counts)
    batch_size = max(_DOCUMENTS_PER_CHAIN, int(_LINES_PER_STEP / counts.mean()))
    for _ in range(steps):
        batch = rng.permutation(len(counts))[:batch_size]
        indices = concat_ranges(starts[batch], counts[batch])
        optimizer.step(
            _compute_gradients(
                model,
                Lines(features[indices], sizes[indices], counts[batch]),
                targets[batch],
            )
        )
    return model


def chain_marginals(
    emissions: np.ndarray, agreement: float, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on chains of the given lengths.

    Returns the probability that each line is good, and the probability that each adjacent pair has the same label.
    """
    forward = _forward_pass(emissions, agreement, lengths)
    backward = _forward_pass(emissions[::-1], agreement, lengths[::-1])[::-1]
    right_indices = np.flatnonzero(~run_starts(element_row_indices(lengths)))
    left = forward[right_indices - 1]
    right = backward[right_indices]
    agreement_log_odds = (
        agreement + np.logaddexp(0, left + right) - np.logaddexp(left, right)
    )
    return sigmoid(forward + backward - emissions), sigmoid(agreement_log_odds)


def _forward_pass(
    emissions: np.ndarray, agreement: float, lengths: np.ndarray
) -> np.ndarray:
    """Return each line's log odds given the lines up to it. Vectorized across chains, one line per step."""
    log_odds = emissions.astype(float)
    by_length = np.argsort(lengths)
    starts = sizes_to_offsets(lengths)[by_length]
    sorted_lengths = lengths[by_length]
    for step, n_finished in enumerate(
        np.searchsorted(sorted_lengths, np.arange(1, lengths.max(initial=0)), "right"),
        1,
    ):
        line_indices = starts[n_finished:] + step
        prev_log_odds = log_odds[line_indices - 1]
        log_odds[line_indices] += np.logaddexp(
            0, prev_log_odds + agreement
        ) - np.logaddexp(agreement, prev_log_odds)
    return log_odds


def _compute_gradients(
    model: LineModel, lines: Lines, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the gradients of the per-line negative log likelihood: expected minus observed feature counts."""
    features = lines.in_context()
    targets = np.repeat(labels, lines.counts)
    lengths = np.add.reduceat(
        lines.counts, np.arange(0, len(labels), _DOCUMENTS_PER_CHAIN)
    )
    probs, agreement_probs = chain_marginals(
        features @ model.weights, model.agreement[0], lengths
    )
    n_agreements = np.count_nonzero(~run_starts(targets, element_row_indices(lengths)))
    n_lines = max(len(targets), 1)
    weight_gradient = (
        probs - targets
    ) @ features / n_lines + _WEIGHT_DECAY * model.weights
    return [
        weight_gradient,
        np.array([(agreement_probs.sum() - n_agreements) / n_lines]),
    ]


def _is_duplicate_in_group(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose hash occurs earlier in the same group."""
    codes = (
        pa.array(mix64(hashes + groups.view(np.uint64)))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return ~run_starts(np.maximum.accumulate(codes))
