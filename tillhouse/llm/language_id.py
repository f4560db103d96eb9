"""Language identification with a convolutional network over UTF-8 bytes (based on Kim, 2014).

Each text is split into fixed-size byte windows. Filters of several widths are convolved with each
window's byte embeddings, followed by max pooling and a softmax layer that outputs language
probabilities. A document's probabilities are the weighted mean over all its windows.

The network is trained with numpy on a bounded sample. It has roughly ten thousand weights and is
serialized in the task closure for batched inference. No shuffle is required.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.llm.tasks import map_column, text_slices
from tillhouse.llm.training import run_adam, softmax
from tillhouse.operators.lookup import join_dimension
from tillhouse.sources.scratch import materialize

UNDETERMINED = "und"

_WINDOW, _EMBEDDING = 64, 8
_WIDTHS, _FILTERS_PER_WIDTH = (2, 3, 5), 32
_MAX_FILTER_WIDTH = max(_WIDTHS)

# All filters are padded to the maximum width. The mask selects each filter's active weights.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * _EMBEDDING)[:, None]
    < np.repeat(_WIDTHS, _FILTERS_PER_WIDTH) * _EMBEDDING
)

# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"

_EXCERPT_BYTES = 1024
_WINDOWS_PER_BATCH = 128
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageModel:
    """The learned ``languages`` and the network's weights."""

    languages: list[str]
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    output_biases: np.ndarray

    @classmethod
    def untrained(
        cls, languages: list[str], rng: np.random.Generator
    ) -> "LanguageModel":
        n_inputs, n_filters = _FILTER_MASK.shape
        weights = (
            rng.normal(0, 0.3, (256, _EMBEDDING)),
            rng.normal(0, n_inputs**-0.5, (n_inputs, n_filters)) * _FILTER_MASK,
            np.zeros(n_filters),
            rng.normal(0, n_filters**-0.5, (n_filters, len(languages))),
            np.zeros(len(languages)),
        )
        return cls(languages, *(weight.astype(np.float32) for weight in weights))

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            self.embeddings,
            self.filters,
            self.filter_biases,
            self.output,
            self.output_biases,
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input byte spans and filter activations, both indexed by position and window."""
        padded = np.pad(
            windows.T, ((0, _MAX_FILTER_WIDTH - 1), (0, 0)), constant_values=_PADDING[0]
        )
        spans = sliding_window_view(padded, _MAX_FILTER_WIDTH, axis=0)
        activations = (
            self.embeddings.take(spans, axis=0).reshape(
                -1, _MAX_FILTER_WIDTH * _EMBEDDING
            )
            @ self.filters
        )
        return spans, activations.reshape(_WINDOW, len(windows), -1)

    def _pool_and_classify(
        self, activations: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(activations.max(axis=0) + self.filter_biases, 0)
        return pooled, softmax(pooled @ self.output + self.output_biases)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return language probabilities, with one row per window."""
        return self._pool_and_classify(self._convolve(windows)[1])[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean cross-entropy gradient for each weight array, backpropagating only through max-pooled positions."""
        spans, activations = self._convolve(windows)
        pooled, error = self._pool_and_classify(activations)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        pooled_grad = error @ self.output.T * (pooled > 0)
        argmax_spans = spans[
            activations.argmax(axis=0), np.arange(len(labels))[:, None]
        ]
        inputs = self.embeddings.take(argmax_spans, axis=0).reshape(
            *pooled_grad.shape, -1
        )
        # Accumulate the gradient by byte value, filter and position within the filter.
        n_positions = argmax_spans.shape[1] * _MAX_FILTER_WIDTH
        bins = argmax_spans.astype(np.intp) * n_positions + np.arange(
            n_positions
        ).reshape(-1, _MAX_FILTER_WIDTH)
        byte_grad = np.bincount(
            bins.ravel(), pooled_grad.repeat(_MAX_FILTER_WIDTH), 256 * n_positions
        ).reshape(256, n_positions)
        return [
            byte_grad @ self.filters.T.reshape(n_positions, _EMBEDDING),
            np.einsum("wf,wfi->if", pooled_grad, inputs) * _FILTER_MASK,
            pooled_grad.sum(axis=0),
            pooled.T @ error,
            error.sum(axis=0),
        ]


def _split_byte_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into one or more padded, fixed-size windows. Return the windows and each text's row offset."""
    counts = np.array([max(1, -(-len(text) // _WINDOW)) for text in texts])
    padded = b"".join(
        text.ljust(count * _WINDOW, _PADDING)
        for text, count in zip(texts, counts, strict=True)
    )
    return (
        np.frombuffer(padded, np.uint8).reshape(-1, _WINDOW),
        np.cumsum(counts) - counts,
    )


def _document_probabilities(model: LanguageModel, texts: list[bytes]) -> np.ndarray:
    """Average window probabilities per text, weighted by potential letter bytes so numeric tables have little effect."""
    windows, offsets = _split_byte_windows(texts)
    batches = np.split(
        windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
    )
    weights = (
        np.count_nonzero((windows >= ord("A")) & (windows != _PADDING[0]), axis=1)
        + 0.001
    )
    sums = np.add.reduceat(
        np.concatenate([model.probabilities(batch) for batch in batches])
        * weights[:, None],
        offsets,
    )
    return sums / sums.sum(axis=1, keepdims=True)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _training_sample(docs: DataFrame, max_documents: int, seed: int) -> list[Row]:
    """Collect a stratified sample of up to ``max_documents`` ``lang``/``excerpt`` rows, with an equal quota per language."""
    labelled = docs.select("doc_id", "text", "lang").filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    counts = materialize(labelled.groupBy("lang").count())
    sample_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11)
    start = (
        sample_hash % F.greatest(F.octet_length("text") - _EXCERPT_BYTES + 1, F.lit(1))
        + 1
    )
    excerpt = F.substring(
        F.col("text").cast("binary"), start.cast("int"), _EXCERPT_BYTES
    )
    return (
        join_dimension(
            labelled.select(
                "lang", excerpt.alias("excerpt"), sample_hash.alias("draw")
            ),
            counts,
            "lang",
            "inner",
        )
        .withColumn("turn", F.col("draw") / float(1 << 53) * F.col("count"))
        .filter(F.col("turn") < max_documents / max(counts.count(), 1))
        .orderBy("turn", "lang")
        .limit(max_documents)
        .collect()
    )


def train_language_model(
    docs: DataFrame, max_documents: int = 8000, steps: int = 500, seed: int = 0
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from up to ``max_documents`` rows, sampled by hash from the full input.

    Each row contributes a 1 KB excerpt from a random offset. Each step samples new windows from the
    excerpts and truncates some of them. Rows with no language label or no letters are skipped; if none
    remain, the model has no languages. The result depends on the seed, but not on row order or partitioning.
    """
    sample = _training_sample(docs, max_documents, seed)
    rng = np.random.default_rng(seed)
    languages = sorted({row.lang for row in sample})
    model = LanguageModel.untrained(languages, rng)
    excerpts = [bytes(row.excerpt) for row in sample]
    labels = np.array([languages.index(row.lang) for row in sample])
    sizes = np.array([*map(len, excerpts)])

    def compute_gradients() -> list[np.ndarray]:
        indices = rng.integers(len(sample), size=_WINDOWS_PER_BATCH)
        lengths = rng.integers(_MAX_FILTER_WIDTH, 4 * _WINDOW, size=len(indices)).clip(
            max=_WINDOW
        )
        starts = rng.integers((sizes[indices] - lengths).clip(min=0) + 1)
        crops = [
            excerpts[index][start:end]
            for index, start, end in zip(indices, starts, starts + lengths, strict=True)
        ]
        return model.gradients(_split_byte_windows(crops)[0], labels[indices])

    run_adam(
        model.weights, compute_gradients, steps if len(languages) > 1 else 0, rate=0.02
    )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most probable language of the whole text, and its probability as ``score``.

    Predictions depend only on the text, so duplicate rows get the same result. Ties resolve to the first
    language in ``model.languages``. Text that is null or has no letters gets ``und`` with score 0, as does
    all text if the model has no languages. Existing ``lang_pred`` and ``score`` columns are overwritten,
    and empty input produces empty output.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            texts[chunk_slice].cast(pa.binary()).to_pylist()
            for chunk_slice in text_slices(texts, _BATCH_BYTES)
        ]
        probs = np.concatenate(
            [_document_probabilities(model, chunk) for chunk in chunks]
        )
        top_languages = pa.array(model.languages).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [top_languages, pa.array(probs.max(axis=1))], ["language", "score"]
        )

    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    prediction = map_column(
        F.coalesce("text", F.lit("")), predict_batch, "language string, score double"
    )
    return docs.withColumns(
        {
            "lang_pred": F.when(_has_letter(), prediction["language"]).otherwise(
                UNDETERMINED
            ),
            "score": F.when(_has_letter(), prediction["score"]).otherwise(0.0),
        }
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language scores above ``min_score``, leaving their columns unchanged."""
    predictions = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    return predictions.filter(F.col("score") > min_score).select("row.*")
