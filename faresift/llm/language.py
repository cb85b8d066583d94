"""Language identification with a string kernel.

The similarity of two texts is the number of distinct byte n-grams they share, of all lengths up to
`MAX_GRAM`, divided by the geometric mean of their own n-gram counts: the normalized blended
spectrum kernel with presence bits (Ionescu, Popescu and Cahill, 2014). A one-vs-rest ridge
regression per language is fitted in the span of a few landmark texts (the Nyström method).
Tasks aggregate the normal equations, so only a landmarks-by-landmarks matrix is ever collected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
)

from faresift.llm.arrays import (
    flatten_bytes,
    matrix_to_list_array,
    run_start_mask,
    text_slices,
)
from faresift.llm.frames import column, map_texts, sanitize_text, with_expensive_columns
from faresift.session import register_module_by_value
from faresift.workspace import materialize

register_module_by_value(__name__)

UNDETERMINED = "und"
MAX_GRAM = 4

# An n-gram's bytes are packed into an integer, padded with a byte that never occurs in UTF-8.
_PAD_BYTE = 0xFF
_GRAM_BITS = 8 * MAX_GRAM

# Longer texts serve as landmarks only where a language has no others, which keeps the model small.
_LANDMARK_BYTES = 2**13
_GRAMS_PER_PRODUCT = 2**12
_BYTES_PER_SORT = 2**21
_FIT_TASKS = 8
# Oversample by this many rows so that even a tiny sample is unlikely to miss its target size.
_SAMPLE_MARGIN = 50


def _iter_longest_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield sorted, distinct (row, n-gram) keys for one bounded chunk of the texts at a time."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    padded = np.insert(data, np.repeat(offsets[1:], MAX_GRAM), _PAD_BYTE)
    offsets = offsets + MAX_GRAM * np.arange(len(offsets))
    grams = np.ndarray(
        len(padded) - MAX_GRAM + 1, f">u{MAX_GRAM}", padded, strides=(1,)
    )
    for start in range(0, len(grams), _BYTES_PER_SORT):
        end = min(start + _BYTES_PER_SORT, len(grams))
        rows = np.repeat(
            np.arange(len(texts)) << _GRAM_BITS, np.diff(offsets.clip(start, end))
        )
        keys = np.sort((rows | grams[start:end])[padded[start:end] != _PAD_BYTE])
        yield keys[run_start_mask(keys)]


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every distinct n-gram in each lowercased text."""
    keys = reduce(np.union1d, _iter_longest_ngrams(texts))
    keys_by_length = []
    # Shorter n-grams are prefixes of the longest, so one sort covers all lengths.
    for shift in range(0, _GRAM_BITS, 8):
        keys = keys | ((1 << shift) - 1)
        keys = keys[run_start_mask(keys)]
        keys_by_length.append(keys[(keys >> shift) & 0xFF != _PAD_BYTE])
    keys = np.concatenate(keys_by_length)
    return keys >> _GRAM_BITS, keys.astype(np.uint32)


def _build_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the COO indices of the binary texts-by-`vocabulary` matrix, and each text's norm."""
    rows, grams = _extract_ngrams(texts)
    norms = np.sqrt(np.maximum(np.bincount(rows, minlength=len(texts)), 1))
    columns = pc.index_in(grams, pa.array(vocabulary)).fill_null(-1).to_numpy()
    return rows[columns >= 0], columns[columns >= 0], norms


@dataclass(frozen=True)
class Landmarks:
    """The texts that form the model's basis, stored as a sparse n-gram presence matrix."""

    grams: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Landmarks":
        """Build landmarks from `texts`, which must contain at least one text."""
        grams = np.unique(_extract_ngrams(texts)[1])
        return cls(grams, *_build_features(texts, grams))

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the texts-by-landmarks kernel using dense products over blocks of n-grams."""
        rows, columns, norms = _build_features(texts, self.grams)

        def build_dense_block(
            rows: np.ndarray, columns: np.ndarray, n_rows: int, start: int
        ) -> np.ndarray:
            in_block = (columns >= start) & (columns < start + _GRAMS_PER_PRODUCT)
            block = np.zeros((n_rows, _GRAMS_PER_PRODUCT), np.float32)
            block[rows[in_block], columns[in_block] - start] = 1
            return block

        shared_counts = np.zeros((len(norms), len(self.norms)))
        for start in range(0, len(self.grams), _GRAMS_PER_PRODUCT):
            landmark_block = build_dense_block(
                self.rows, self.columns, len(self.norms), start
            )
            shared_counts += (
                build_dense_block(rows, columns, len(norms), start) @ landmark_block.T
            )
        return shared_counts / np.outer(norms, self.norms)


def _sparse_product(
    rows: np.ndarray, columns: np.ndarray, n_rows: int, dense: np.ndarray
) -> np.ndarray:
    """Multiply the sparse binary matrix with ones at (`rows`, `columns`) by `dense`."""
    return np.column_stack(
        [np.bincount(rows, vector[columns], n_rows) for vector in dense.T]
    )


@dataclass(frozen=True)
class LanguageModel:
    """Fitted regressions. A text's scores are its kernel with the landmarks times coefficients.

    The kernel is itself a product of presence matrices, so the product of the landmark matrix and
    the coefficients is precomputed as `weights`, a `grams`-by-`languages` matrix.
    """

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each text against each language: near 1 for its language and near 0 for others."""
        rows, columns, norms = _build_features(texts, self.grams)
        return _sparse_product(rows, columns, len(texts), self.weights) / norms[:, None]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return ``lang_pred`` and ``score`` per text. Ties go to the first language by name."""
        scores = self.scores(texts)
        predictions = pa.array(self.languages).take(scores.argmax(1))
        return pa.StructArray.from_arrays(
            [predictions, scores.max(1).clip(0, 1)], ["lang_pred", "score"]
        )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_training_texts(
    examples: DataFrame, counts: dict[str, int], rows_per_language: int
) -> DataFrame:
    """Sample up to `rows_per_language` distinct texts per language, deterministically by hash.

    Rows are prefiltered by hash, so only about twice that many are shuffled.
    """
    language, text = col("language"), col("text")
    n_candidates = 2 * rows_per_language + _SAMPLE_MARGIN
    rates = (
        lit(value) for name, n in counts.items() for value in (name, n_candidates / n)
    )
    hash_fraction = shiftrightunsigned(xxhash64(text), 11) / 2**53
    row_number = F.row_number().over(
        Window.partitionBy(language).orderBy(hash_fraction, text)
    )
    return (
        examples.filter(hash_fraction < create_map(*rates)[language])
        .distinct()
        .withColumn("turn", row_number)
        .filter(col("turn") <= rows_per_language)
    )


def _normal_equations(
    landmarks: Landmarks, languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's sum of [K'K | K'Y] for kernel rows K and one-vs-rest targets Y."""
    sums = np.zeros((len(landmarks.norms), len(landmarks.norms) + len(languages)))
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            kernel = landmarks.kernel(batch["text"][row_slice])
            labels = pc.index_in(
                batch["language"][row_slice], pa.array(languages)
            ).to_numpy()
            sums += kernel.T @ np.hstack([kernel, np.eye(len(languages))[labels]])
    yield pa.record_batch({"sums": matrix_to_list_array(sums.reshape(1, -1))})


def fit_languages(
    labelled_docs: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    rows_per_language: int = 2000,
    n_landmarks: int = 384,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a language classifier on `labelled_docs`. The model does not depend on row order.

    Rows with a null language or no letters are skipped, and texts are deduplicated.
    If no usable rows remain, the model predicts ``und`` for every text.

    Args:
        rows_per_language: maximum training sample size per language. Texts are not truncated.
        n_landmarks: split evenly across languages; must be at least the number of languages.
    """
    examples = labelled_docs.select(
        column(language_col).cast("string").alias("language"),
        sanitize_text(text_col).alias("text"),
    ).filter(col("language").isNotNull() & _has_letter(col("text")))
    n_distinct = approx_count_distinct("text")
    counts = dict(examples.groupBy("language").agg(n_distinct).take(n_landmarks + 1))
    if len(counts) > n_landmarks:
        raise ValueError(f"more than {n_landmarks} languages need more landmarks")
    if not counts:
        return LanguageModel([UNDETERMINED], np.zeros(1, np.uint32), np.zeros((1, 1)))
    sample = materialize(
        _sample_training_texts(examples, counts, rows_per_language), "language-sample"
    )
    landmark_window = Window.partitionBy("language").orderBy(
        octet_length("text") > _LANDMARK_BYTES, "turn"
    )
    landmark_table = (
        sample.withColumn("turn", F.row_number().over(landmark_window))
        .filter(col("turn") <= n_landmarks // len(counts))
        .toArrow()
        .sort_by([("language", "ascending"), ("turn", "ascending")])
    )

    languages = landmark_table["language"].unique().to_pylist()
    texts = landmark_table["text"].combine_chunks()
    landmarks = Landmarks.of(texts)
    partial_sums = sample.repartition(_FIT_TASKS).mapInArrow(
        partial(_normal_equations, landmarks, languages), "sums array<double>"
    )
    sums = sum(partial_sums.toArrow()["sums"].to_numpy()).reshape(len(texts), -1)
    gram_matrix, targets = np.hsplit(sums, [len(texts)])
    # Near-duplicate landmarks make their kernel singular, so add a small diagonal jitter.
    penalty = ridge * landmarks.kernel(texts) + 1e-8 * np.eye(len(texts))
    coefficients = (
        np.linalg.solve(gram_matrix + penalty, targets) / landmarks.norms[:, None]
    )
    weights = _sparse_product(
        landmarks.columns, landmarks.rows, len(landmarks.grams), coefficients
    )
    return LanguageModel(languages, landmarks.grams, weights)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the highest regression value clipped to [0, 1].

    Predictions depend only on the full text, so duplicate rows get equal results. Null texts and
    texts without letters get ``und`` and score 0. Other columns pass through; an empty table stays
    empty.
    """
    prediction = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
    prediction = map_texts(sanitize_text(text_col), model.predict, prediction)
    has_letter = _has_letter(sanitize_text(text_col))
    return with_expensive_columns(
        docs,
        lang_pred=when(has_letter, prediction["lang_pred"]).otherwise(UNDETERMINED),
        score=when(has_letter, prediction["score"]).otherwise(0.0),
    )
