"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) for short text sequences.

A labelling splits the tokens into segments: entities of up to `MAX_TOKENS` tokens, and single
non-entity tokens. Each segment is scored on segment-level features, such as its full shape and
its digit count. Dynamic programming selects boundaries and entity kinds jointly, vectorized over
a batch of sequences.
"""

import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np

from faresift.llm.arrays import mix64
from faresift.session import register_module_by_value

register_module_by_value(__name__)

MAX_TOKENS = 16

_TOKEN = re.compile(r"\d+|[^\W\d_]+|\S")
_FEATURE_BITS = 17
_TOKENS_PER_BATCH = 2**12
_EXAMPLES_PER_STEP = 32
_LOG_ZERO = -1e6

Span = tuple[str, int, int]
_GLUED, _SPACE, _LINE_BREAK = range(3)
_TOKEN_FIELDS = (
    "start end gap word shape form char_class n_digits cue earlier_cue".split()
)
_TOKEN_TYPE = np.dtype([(name, np.uint64) for name in _TOKEN_FIELDS])
_FORMS = ["0", "a", "Aa", "A"]


def _code(text: str) -> int:
    return zlib.crc32(text.encode())


def tokenize(text: str) -> np.ndarray:
    """Split into digit runs, letter runs and single symbols. Cues are the two preceding words."""
    tokens, end, cue, earlier_cue = [], None, 0, 0
    for match in _TOKEN.finditer(text):
        word = match[0]
        separator = "\n" if end is None else text[end : match.start()]
        gap = _LINE_BREAK if "\n" in separator else _SPACE if separator else _GLUED
        n_digits = len(word) * word.isdecimal()
        end = match.end()
        if n_digits:
            form, shape = "0", f"0{min(n_digits, 20)}"
        elif word.isalpha():
            form = shape = "A" if word.isupper() else "Aa" if word[0].isupper() else "a"
        else:
            form = shape = word
        char_class = 1 << (
            _FORMS.index(form) if form in _FORMS else 4 + ord(word[0]) % 60
        )
        word_hash = _code(shape if n_digits else word.lower())
        features = word_hash, _code(shape), _code(form), char_class, n_digits
        tokens.append((*match.span(), gap, *features, cue, earlier_cue))
        if word.isalnum():
            cue, earlier_cue = word_hash, cue
    return np.array(tokens, _TOKEN_TYPE)


def _hash(*parts: np.ndarray | int) -> np.ndarray:
    combined = parts[0]
    for part in parts[1:]:
        combined = mix64(combined * np.uint64(0x9E3779B97F4A7C15) + part + 1)
    return combined


def _is_entity_boundary(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return whether an entity may start or end between two tokens, i.e. not within a word."""
    has_symbol = (left["char_class"] | right["char_class"]) >> len(_FORMS) > 0
    return (right["gap"] != _GLUED) | has_symbol


class Segments(NamedTuple):
    """Candidate segments of a batch, indexed by sequence, start token and length minus one.

    Attributes:
        features: one array of feature hashes per feature template, each indexed as above.
        possible: mask of the segments that can be entities.
        is_real: mask of non-padding tokens. Every sequence has at least one padding token.
    """

    features: np.ndarray
    possible: np.ndarray
    is_real: np.ndarray

    @classmethod
    def of(cls, sequences: Sequence[np.ndarray]) -> "Segments":
        """Build the candidate segments for a batch of token sequences."""
        width = max(map(len, sequences)) + 1
        padded = np.zeros((len(sequences), width + MAX_TOKENS + 2), _TOKEN_TYPE)
        padded["gap"] = _LINE_BREAK
        for row, tokens in zip(padded, sequences):
            row[1 : len(tokens) + 1] = tokens
        before, *shifted = (
            padded[:, shift : shift + width] for shift in range(MAX_TOKENS + 3)
        )
        first = shifted[0]
        start_features = [
            first["word"],
            _hash(before["word"], first["gap"]),
            _hash(before["form"], before["gap"], first["gap"], first["form"]),
            _hash(first["cue"], first["form"]),
            _hash(first["cue"], first["earlier_cue"], first["form"]),
        ]
        shape = form = classes = n_digits = np.zeros(first.shape, np.uint64)
        is_valid_prefix = _is_entity_boundary(before, first)
        features = []
        possible = []
        for offset in range(MAX_TOKENS):
            last, after, second_after = shifted[offset : offset + 3]
            gap = last["gap"] if offset else 0
            shape = _hash(shape, last["shape"] + gap)
            form = _hash(form, last["form"] + gap)
            classes = classes | last["char_class"]
            n_digits = n_digits + last["n_digits"]
            segment_features = [
                shape,
                form,
                _hash(classes, offset),
                _hash(classes, n_digits, first["form"]),
                _hash(first["cue"], form),
                _hash(first["form"], last["word"], min(offset, 1)),
                _hash(first["form"], shifted[min(offset, 1)]["word"], min(offset, 2)),
                _hash(last["form"], after["gap"], after["form"], second_after["gap"]),
            ]
            hashes = [
                _hash(x, i) for i, x in enumerate([*start_features, *segment_features])
            ]
            features.append((np.array(hashes) >> (64 - _FEATURE_BITS)).astype(np.int32))
            is_valid_prefix = is_valid_prefix & (last["end"] > 0) & (gap != _LINE_BREAK)
            possible.append(is_valid_prefix & _is_entity_boundary(last, after))
        return cls(np.stack(features, -1), np.stack(possible, -1), first["end"] > 0)


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    maxima = values.max(axis, keepdims=True)
    return np.log(np.exp(values - maxima).sum(axis)) + maxima.squeeze(axis)


def _batch_by_length(lengths: Sequence[int]) -> Iterator[list[int]]:
    """Yield batches of sequence indices, grouped by length to fit the padded token budget."""
    batch = []
    for index in np.argsort(lengths, kind="stable").tolist():
        if batch and (len(batch) + 1) * (lengths[index] + 1) > _TOKENS_PER_BATCH:
            yield batch
            batch = []
        batch.append(index)
    if batch:
        yield batch


@dataclass
class SemiCrf:
    """A semi-Markov CRF tagger. Label 0 is "outside", and label i + 1 is ``kinds[i]``.

    Attributes:
        weights: weight matrix indexed by feature hash and label.
        transitions: transition scores indexed by previous label and next label.
    """

    kinds: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[str, Sequence[Span]]], n_epochs: int = 2
    ) -> "SemiCrf":
        """Train a model by maximizing the likelihood of the labelled spans with AdaGrad.

        A span that is not a valid segment, such as part of a word, is treated as outside.
        """
        kinds = sorted({kind for _, spans in examples for kind, _, _ in spans})
        n_labels = len(kinds) + 1
        weights = np.zeros((2**_FEATURE_BITS, n_labels), np.float32)
        model = cls(kinds, weights, np.zeros((n_labels, n_labels), np.float32))
        sq_sums = [
            np.full_like(param, 0.1) for param in (model.weights, model.transitions)
        ]
        tokenized = [(tokenize(text), spans) for text, spans in examples]
        tokenized.sort(key=lambda example: len(example[0]))
        starts = range(0, len(tokenized), _EXAMPLES_PER_STEP)
        rng = np.random.default_rng(0)
        for start in (
            start for _ in range(n_epochs) for start in rng.permutation(starts)
        ):
            grads = model._gradient(
                *zip(*tokenized[start : start + _EXAMPLES_PER_STEP])
            )
            for param, sq_sum, (rows, grad) in zip(
                (weights, model.transitions), sq_sums, grads
            ):
                sq_sum[rows] += grad**2
                param[rows] += 0.5 * grad / np.sqrt(sq_sum[rows])
        return model

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's entity spans in order, using Viterbi decoding."""
        sequences = [tokenize(text) for text in texts]
        entities = [[] for _ in texts]
        for batch in _batch_by_length([len(tokens) for tokens in sequences]):
            scores = self.scores(Segments.of([sequences[index] for index in batch]))
            totals = self._complete(scores, np.max)
            lengths = totals.argmax(2) + 1
            labels = (self.transitions + totals.max(2)[:, :, None, :]).argmax(3)
            for row, index in enumerate(batch):
                tokens, pos, label = sequences[index], 0, 0
                while pos < len(tokens):
                    label = labels[row, pos, label]
                    first = tokens[pos]
                    pos = pos + lengths[row, pos, label]
                    if label:
                        span = int(first["start"]), int(tokens[pos - 1]["end"])
                        entities[index].append((self.kinds[label - 1], *span))
        return entities

    def scores(self, segments: Segments) -> np.ndarray:
        """Return the score of each segment for each label."""
        features, possible, is_real = segments
        scores = np.full(
            (*possible.shape, len(self.transitions)), _LOG_ZERO, np.float32
        )
        scores[possible] = sum(self.weights[hashes] for hashes in features[:, possible])
        scores[..., 0] = _LOG_ZERO
        scores[:, :, 0, 0] = self.weights[features[..., 0], 0].sum(0) * is_real
        return scores

    def _complete(self, scores: np.ndarray, reduce_fn: Callable) -> np.ndarray:
        """Return each segment's score plus its backward score, reduced by max or log-sum-exp."""
        n_sequences, width, _, n_labels = scores.shape
        beta = np.full(
            (n_sequences, width + MAX_TOKENS, n_labels), _LOG_ZERO, np.float32
        )
        beta[:, width], totals = 0, scores.copy()
        for pos in reversed(range(width)):
            totals[:, pos] += beta[:, pos + 1 : pos + 1 + MAX_TOKENS]
            beta[:, pos] = reduce_fn(
                self.transitions + reduce_fn(totals[:, pos], 1)[:, None], 2
            )
        return totals

    def expectations(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute segment marginals and expected transition counts with forward-backward."""
        n_sequences, width, _, n_labels = scores.shape
        alpha = np.full((n_sequences, width + 1, n_labels), _LOG_ZERO, np.float32)
        alpha[:, 0, 0], incoming = 0, np.empty_like(alpha[:, 1:])
        for pos in range(width):
            incoming[:, pos] = _logsumexp(alpha[:, pos, :, None] + self.transitions, 1)
            lags = np.arange(min(MAX_TOKENS, pos + 1))
            alpha[:, pos + 1] = _logsumexp(
                incoming[:, pos - lags] + scores[:, pos - lags, lags], 1
            )
        totals = self._complete(scores, _logsumexp) - alpha[:, -1, 0, None, None, None]
        log_trans = (
            alpha[:, :-1, :, None]
            + self.transitions
            + _logsumexp(totals, 2)[:, :, None, :]
        )
        return np.exp(incoming[:, :, None] + totals), np.exp(log_trans).sum((0, 1))

    def _true_segments(
        self, tokens: np.ndarray, spans: Sequence[Span], possible: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start token, length minus one, label) for each gold segment, including padding."""
        by_start, by_end = (
            dict(zip(tokens[side].tolist(), count())) for side in ("start", "end")
        )
        entities = {
            by_start.get(start): (kind, by_end.get(end, -1))
            for kind, start, end in spans
        }
        pos = 0
        while pos < len(possible):
            kind, last = entities.get(pos, ("", -1))
            is_valid = 0 <= last - pos < MAX_TOKENS and possible[pos, last - pos]
            yield (
                (pos, last - pos, self.kinds.index(kind) + 1)
                if is_valid
                else (pos, 0, 0)
            )
            pos = last + 1 if is_valid else pos + 1

    def _gradient(
        self, sequences: Sequence[np.ndarray], targets: Sequence[Sequence[Span]]
    ) -> list:
        """Return a batch's (rows to update, gradients) for the weights and for the transitions."""
        segments = Segments.of(sequences)
        errors, transition_errors = (
            -x for x in self.expectations(self.scores(segments))
        )
        for sequence_errors, *example in zip(
            errors, sequences, targets, segments.possible
        ):
            prev_label = 0
            for pos, offset, label in self._true_segments(*example):
                sequence_errors[pos, offset, label] += 1
                transition_errors[prev_label, label] += 1
                prev_label = label
        is_active = (np.abs(errors).max(3) > 1e-4) & segments.is_real[:, :, None]
        rows, inverse = np.unique(
            segments.features[:, is_active].ravel(), return_inverse=True
        )
        per_feature = np.tile(errors[is_active], (len(segments.features), 1))
        grads = np.column_stack(
            [np.bincount(inverse, x, len(rows)) for x in per_feature.T]
        )
        return [(rows, grads), (slice(None), transition_errors)]
