"""Sentence-level toxicity scoring with a string-kernel support vector machine (SVM).

Each sentence is a bag of words scored by its most toxic word, which makes this a multiple-instance SVM (Andrews
et al., NIPS 2002). Words are compared with a subsequence kernel, so insults obfuscated with spacing or inserted
characters are still detected. The Nystroem approximation (Williams and Seeger, NIPS 2000) limits kernel evaluation to
a few hundred landmark words. A text's margin is a weighted sum of its top two word margins, regardless of its length.
The weights are learned from the labels and determine whether a single borderline word is enough to flag a text.

An insult may also be split across tokens ("dim wit"), so concatenations of adjacent words in a sentence are scored
with the same kernel. A second SVM, trained with hard negatives from the clean texts, filters out false positives.

Labels may apply to single sentences or to whole texts. Every sentence of a clean text is labelled clean. A sentence
in a toxic text is labelled toxic if it contains a word that is associated with the toxic label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirestrata.llm.arrays import (
    WordCache,
    split_batches_by_size,
    run_start_mask,
    concat_ranges,
    splitmix64_finalize,
)
from hirestrata.llm.frames import Materializer, broadcast_model
from hirestrata.llm.sentences import (
    Sentences,
    iter_merged_fragments,
    split_sentences,
    deobfuscate_words,
)
from hirestrata.llm.string_kernel import WINDOW_SIZE, LandmarkKernel
from hirestrata.scratch import staging

MAX_TRAINING_TEXTS = 6000
MAX_TRAINING_BYTES = 16 << 20
NUM_LANDMARKS = 256
THRESHOLD = 0.5
_REGULARIZATION_STRENGTH = 10.0
_STEM_LENGTH = 5
_MIN_STEM_MATCHES = 5
_MAX_TRAINING_WORDS = 6000
_AUGMENTATIONS_PER_WORD = 8
_AUGMENTATION_WEIGHT = 0.25
# Target margin for a toxic word whose stem also appears in clean texts.
_UNCERTAIN_MARGIN = 0.2
# Maps a margin of 1 to a score of 0.95.
_SIGMOID_SCALE = 3.0


@dataclass
class ToxicityModel:
    """Toxicity classifier that combines word margins into a text margin using `pooling` and `bias`.

    A word's margin is the dot product of its `kernel` values and `weights`. A concatenation of words counts as toxic
    if its margin is at least `-word_bias` and its margin under `join_weights` is at least `-join_bias`.
    """

    kernel: LandmarkKernel
    weights: np.ndarray
    pooling: np.ndarray
    bias: float
    word_bias: float
    join_weights: np.ndarray
    join_bias: float
    _memo: WordCache | None = field(default=None, init=False, repr=False)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a score between 0 and 1 for each text. Texts without words are scored from the bias alone."""
        self._memo = self._memo or WordCache(self._word_margins)
        sentences = split_sentences(texts)
        word_margins = self._with_joins(
            self._memo(sentences.words).to_numpy(), sentences
        )
        text_margins = (
            _top_two_margins(word_margins, sentences) @ self.pooling + self.bias
        )
        return 0.5 + 0.5 * np.tanh(_SIGMOID_SCALE / 2 * text_margins)

    def _with_joins(self, word_margins: np.ndarray, sentences: Sentences) -> np.ndarray:
        """Assign the margin of each toxic concatenation to its words.

        When concatenations overlap, the one with the highest margin wins and counts as a single word.
        """
        concats, margins, first, last = _find_toxic_concatenations(
            self.kernel, self.weights, -self.word_bias, sentences, word_margins
        )
        toxic_indices = np.flatnonzero(
            self.kernel.project(concats, self.join_weights) + self.join_bias >= 0
        )
        span_lengths = (last - first + 1)[toxic_indices]
        word_indices = concat_ranges(first[toxic_indices], span_lengths)
        concat_ids = np.repeat(toxic_indices, span_lengths)
        max_margins = word_margins.copy()
        updated_margins = word_margins.copy()
        np.maximum.at(max_margins, word_indices, margins[concat_ids])
        is_max = ~np.isin(
            concat_ids, concat_ids[max_margins[word_indices] > margins[concat_ids]]
        )
        updated_margins[word_indices[is_max]] = margins[concat_ids[is_max]]
        return updated_margins

    def _word_margins(self, words: pa.Array) -> pa.Array:
        normalized = deobfuscate_words(words).dictionary_encode()
        return pa.array(self.kernel.project(normalized.dictionary, self.weights)).take(
            normalized.indices
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_texts: int = MAX_TRAINING_TEXTS,
    max_bytes: int = MAX_TRAINING_BYTES,
    landmarks: int = NUM_LANDMARKS,
) -> ToxicityModel:
    """Train a model on the `text` of the documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    Training runs in one task on a deterministic sample of at most `max_texts` whole texts and `max_bytes` bytes.
    Toxic texts get up to a third of each budget. Null ids, labels and texts are ignored, duplicate rows count once,
    and conflicting labels resolve to toxic. If either class is missing, the model classifies every text as clean.
    """
    with staging(documents.sparkSession) as stage:
        sample = _sample_labelled_texts(
            documents, labels, max_texts, max_bytes, stage
        ).repartition(1)
        schema = (
            "landmarks array<string>, weights array<double>, pooling array<double>, bias double, "
            "word_bias double, join_weights array<double>, join_bias double"
        )
        model_rows = sample.mapInArrow(
            partial(_fit_sample, landmarks=landmarks), schema
        ).collect()
    if not model_rows:
        return _non_toxic_fallback_model()
    landmark_words, *params = model_rows[0]
    params = (np.array(value) if isinstance(value, list) else value for value in params)
    return ToxicityModel(LandmarkKernel(landmark_words), *params)


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add or replace `output_col` with the toxicity score of the full `text`, without a shuffle.

    The score depends only on the text, so duplicate rows get the same score. Null text is treated as empty.
    """
    return documents.withColumn(output_col, _toxicity_score(documents, model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return documents.filter(_toxicity_score(documents, model) < threshold)


def _non_toxic_fallback_model() -> ToxicityModel:
    return ToxicityModel(
        LandmarkKernel([]), np.zeros(0), np.zeros(2), -1.0, -1.0, np.zeros(0), -1.0
    )


def _find_toxic_concatenations(
    kernel: LandmarkKernel,
    weights: np.ndarray,
    min_margin: float,
    sentences: Sentences,
    word_margins: np.ndarray,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Find concatenations that reach `min_margin` and score higher than each of their words.

    Returns the concatenated strings, their margins, and the indices of their first and last words.
    """
    landmarks = pa.array(kernel.landmarks, pa.string())
    toxic_landmarks = landmarks.filter(
        kernel.project(landmarks, weights) >= min_margin
    ).to_pylist()
    matches = [
        (landmarks[:0], np.zeros(0, np.float32), np.zeros(0, int), np.zeros(0, int))
    ]
    for concats, first, last in iter_merged_fragments(sentences, toxic_landmarks):
        encoded = concats.dictionary_encode()
        unique_concats = encoded.dictionary.cast(pa.string())
        codes = encoded.indices.to_numpy()
        candidates = np.flatnonzero(
            kernel.ceilings(unique_concats, weights) >= min_margin
        )
        margins = np.full(len(unique_concats), -np.inf, np.float32)
        margins[candidates] = kernel.project(unique_concats.take(candidates), weights)
        margins = margins[codes]
        selected = np.flatnonzero(margins >= min_margin)
        span_lengths = last[selected] - first[selected] + 1
        concat_ids = np.repeat(selected, span_lengths)
        selected = np.setdiff1d(
            selected,
            concat_ids[
                word_margins[concat_ranges(first[selected], span_lengths)]
                >= margins[concat_ids]
            ],
        )
        matches.append(
            (
                unique_concats.take(codes[selected]),
                margins[selected],
                first[selected],
                last[selected],
            )
        )
    string_chunks, *numeric_chunks = zip(*matches)
    return pa.concat_arrays(string_chunks), *map(np.concatenate, numeric_chunks)


def _top_two_margins(margins: np.ndarray, sentences: Sentences) -> np.ndarray:
    """Return the two largest distinct word margins for each text, with 0 for missing values."""
    offsets = sentences.word_bounds[sentences.text_bounds]
    has_words = np.diff(offsets) > 0
    top_two = np.zeros((len(offsets) - 1, 2), np.float32)
    top_two[has_words, 0] = np.maximum.reduceat(margins, offsets[:-1][has_words])
    # Use a tolerance, since the margins of two spellings of the same word may differ by rounding error.
    remaining = np.where(
        margins < np.repeat(top_two[:, 0] - 1e-4, np.diff(offsets)), margins, 0
    )
    top_two[has_words, 1] = np.maximum.reduceat(remaining, offsets[:-1][has_words])
    return top_two


def _toxicity_score(documents: DataFrame, model: ToxicityModel) -> Column:
    model_broadcast = broadcast_model(documents, model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = split_batches_by_size([pa.record_batch({"text": texts})], "text")
            yield pa.array(
                np.concatenate(
                    [model_broadcast.value.scores(chunk["text"]) for chunk in chunks]
                    or [[]]
                )
            )

    return F.arrow_udf(score, "double")(F.make_valid_utf8("text"))


def _sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    max_texts: int,
    max_bytes: int,
    stage: Materializer,
) -> DataFrame:
    """Sample distinct labelled texts in hash order, up to the row and byte limits."""
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    doc_labels = doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    toxic_labels, clean_labels = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(count)
        for label, count in ((1, max_texts // 3), (0, max_texts - max_texts // 3))
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(toxic_labels.union(clean_labels)), "doc_id"
    )
    texts = texts.selectExpr(
        "toxic", "xxhash64(text) AS key", "make_valid_utf8(text) AS text"
    )
    byte_budget = f"{max_bytes} * (2 - toxic) / 3"
    texts = stage(
        texts.withColumn("size", F.octet_length("text"))
        .filter(f"size <= {byte_budget}")
        .distinct()
    )
    cumulative_sizes = texts.selectExpr(
        "toxic", "key", "sum(size) OVER (PARTITION BY toxic ORDER BY key) AS so_far"
    )
    return texts.join(
        F.broadcast(cumulative_sizes.filter(f"so_far <= {byte_budget}")),
        ["toxic", "key"],
    )


def _fit_sample(
    batches: Iterator[pa.RecordBatch], landmarks: int
) -> Iterator[pa.RecordBatch]:
    """Yield the trained model as a single row, or nothing if either class is missing from the sample."""
    batches = list(batches)
    if not batches:
        return
    sample = pa.Table.from_batches(batches).sort_by(
        [("key", "ascending"), ("toxic", "ascending")]
    )
    is_toxic = sample["toxic"].to_numpy() == 1
    if is_toxic.any() and not is_toxic.all():
        model = _train(sample["text"], is_toxic, landmarks)
        param_names = (
            "weights",
            "pooling",
            "bias",
            "word_bias",
            "join_weights",
            "join_bias",
        )
        params = {name: [getattr(model, name)] for name in param_names}
        yield pa.record_batch(
            {
                "landmarks": pa.array([model.kernel.landmarks], pa.list_(pa.string())),
                **params,
            }
        )


class _LabelledWords(NamedTuple):
    """The sample's `words` as indices into `vocabulary`, with label statistics for each vocabulary entry.

    `worst` counts the toxic sentences in which the entry is the most toxic word. `clean` counts its occurrences in
    clean sentences.
    """

    words: np.ndarray
    vocabulary: pa.Array
    stems: np.ndarray
    worst: np.ndarray
    clean: np.ndarray


def _label_words(sentences: Sentences, is_toxic: np.ndarray) -> _LabelledWords:
    raw = sentences.words.dictionary_encode()
    normalized = deobfuscate_words(raw.dictionary).dictionary_encode()
    vocabulary = normalized.dictionary
    words = normalized.indices.to_numpy()[raw.indices.to_numpy()]
    sentence_ids = np.repeat(
        np.arange(len(sentences.word_bounds) - 1, dtype=np.int32),
        np.diff(sentences.word_bounds),
    )
    text_ids = np.repeat(
        np.arange(len(is_toxic), dtype=np.int32), np.diff(sentences.text_bounds)
    )[sentence_ids]
    stems = (
        pc.utf8_slice_codeunits(vocabulary, 0, _STEM_LENGTH)
        .dictionary_encode()
        .indices.to_numpy()
    )
    association = _word_toxicity_association(stems, words, text_ids, is_toxic)

    candidates = np.flatnonzero((association > 0)[words] & is_toxic[text_ids])
    candidates = candidates[
        np.lexsort((-association[words[candidates]], sentence_ids[candidates]))
    ]
    toxic_counts = np.bincount(
        words[candidates[run_start_mask(sentence_ids[candidates])]],
        minlength=len(vocabulary),
    )
    clean_counts = np.bincount(words[~is_toxic[text_ids]], minlength=len(vocabulary))
    return _LabelledWords(words, vocabulary, stems, toxic_counts, clean_counts)


def _train(
    texts: pa.ChunkedArray, is_toxic: np.ndarray, landmarks: int
) -> ToxicityModel:
    """Train on the most toxic word of each toxic sentence versus the words of clean ones, weighted by frequency.

    The landmarks are the most frequent positives and the clean words most similar to them. Clean words that resemble
    no toxic word all lie near the origin, so a small random sample is enough to represent them.
    """
    sentences = split_sentences(texts)
    words, vocabulary, stems, toxic_counts, clean_counts = _label_words(
        sentences, is_toxic
    )
    fits_window = np.isin(
        pc.utf8_length(vocabulary).to_numpy(), range(1, WINDOW_SIZE + 1)
    )
    positives = _top_positive_indices(toxic_counts * fits_window, _MAX_TRAINING_WORDS)
    toxic_landmarks = vocabulary.take(positives[: landmarks // 2]).to_pylist()
    if not toxic_landmarks or not clean_counts.any():
        return _non_toxic_fallback_model()

    similarity = np.zeros(len(vocabulary))
    for word_ids, kernel_values in LandmarkKernel(toxic_landmarks).similarities(
        vocabulary
    ):
        np.maximum.at(similarity, word_ids, kernel_values.max(axis=1))
    clean_landmark_ids = _top_positive_indices(
        similarity * np.log1p(clean_counts) * (fits_window & (toxic_counts == 0)),
        landmarks - len(toxic_landmarks),
    )
    kernel = LandmarkKernel(
        toxic_landmarks + vocabulary.take(clean_landmark_ids).to_pylist()
    )
    whitening = _matrix_inverse_sqrt(
        kernel.project(pa.array(kernel.landmarks), np.eye(len(kernel.landmarks)))
    )

    rng = np.random.default_rng(0)
    hard_negatives = _top_positive_indices(
        similarity * (clean_counts > 0), _MAX_TRAINING_WORDS
    )
    negatives = np.union1d(
        hard_negatives,
        _top_positive_indices(
            rng.random(len(clean_counts)) * (clean_counts > 0), _MAX_TRAINING_WORDS // 4
        ),
    )
    augmented = _augment_with_insertions(toxic_landmarks, rng)
    examples = pa.concat_arrays(
        [vocabulary.take(positives), pa.array(augmented), vocabulary.take(negatives)]
    )
    signed_weights = np.concatenate(
        [
            toxic_counts[positives],
            np.full(len(augmented), _AUGMENTATION_WEIGHT),
            -clean_counts[negatives],
        ]
    )
    positive_margins = np.where(
        np.bincount(stems, clean_counts)[stems[positives]] > 0, _UNCERTAIN_MARGIN, 1
    )
    target_margins = np.concatenate(
        [
            positive_margins,
            np.repeat(
                positive_margins[: len(toxic_landmarks)], _AUGMENTATIONS_PER_WORD
            ),
            np.ones(len(negatives)),
        ]
    )
    features = kernel.project(examples, whitening)
    weights, bias = _fit_svm(features, signed_weights, target_margins)
    weights = whitening @ weights
    word_margins = kernel.project(vocabulary, weights)[words]
    pooling = _fit_pooling(_top_two_margins(word_margins, sentences), is_toxic, bias)

    in_clean_text = np.repeat(
        ~is_toxic, np.diff(sentences.word_bounds[sentences.text_bounds])
    )
    negative_concats, concat_counts = _find_hard_negative_concatenations(
        kernel, weights, bias, texts.filter(~is_toxic), word_margins[in_clean_text]
    )
    features = np.concatenate([features, kernel.project(negative_concats, whitening)])
    concat_weights, concat_bias = _fit_svm(
        features,
        np.append(signed_weights, -concat_counts),
        np.append(target_margins, np.ones(len(concat_counts))),
    )
    return ToxicityModel(
        kernel, weights, *pooling, bias, whitening @ concat_weights, concat_bias
    )


def _find_hard_negative_concatenations(
    kernel: LandmarkKernel,
    weights: np.ndarray,
    bias: float,
    clean_texts: pa.ChunkedArray,
    word_margins: np.ndarray,
) -> tuple[pa.Array, np.ndarray]:
    """Return the concatenations in `clean_texts` that reach half the toxic word threshold, with their counts."""
    matches = [pa.array([], pa.string())]
    for chunk in split_batches_by_size(
        pa.table({"text": clean_texts}).to_batches(), "text"
    ):
        sentences = split_sentences(chunk["text"])
        chunk_margins, word_margins = np.split(word_margins, [len(sentences.words)])
        matches.append(
            _find_toxic_concatenations(
                kernel, weights, -bias / 2, sentences, chunk_margins
            )[0]
        )
    concats, counts = pa.concat_arrays(matches).sort().value_counts().flatten()
    return concats, counts.to_numpy()


def _fit_pooling(
    top_margins: np.ndarray, is_toxic: np.ndarray, word_bias: float
) -> tuple[np.ndarray, float]:
    """Use max pooling unless an SVM on the top two margins makes significantly fewer training errors."""
    candidates = (np.array([1.0, 0.0]), word_bias), _fit_svm(
        top_margins, np.where(is_toxic, 1.0, -1.0), np.ones(len(is_toxic))
    )
    max_pool_errors, svm_errors = (
        np.count_nonzero((top_margins @ pooling + bias >= 0) != is_toxic)
        for pooling, bias in candidates
    )
    return candidates[
        int(max_pool_errors - svm_errors > 2 * np.sqrt(max_pool_errors + svm_errors))
    ]


def _top_positive_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` largest positive scores."""
    eligible = np.flatnonzero(scores > 0)
    return eligible[np.argsort(-scores[eligible], kind="stable")[:k]]


def _augment_with_insertions(words: list[str], rng: np.random.Generator) -> list[str]:
    """Generate obfuscated variants of toxic words by inserting a random character.

    These extend the SVM's toxic region wherever no clean example constrains it.
    """
    alphabet = sorted(set("".join(words)))
    insertions = (
        (word, rng.integers(1, max(len(word), 2)))
        for word in words
        for _ in range(_AUGMENTATIONS_PER_WORD)
    )
    return [
        word[:pos] + alphabet[rng.integers(len(alphabet))] + word[pos:]
        for word, pos in insertions
    ]


def _word_toxicity_association(
    stems: np.ndarray, words: np.ndarray, text_ids: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Score each word's association with toxic texts, or 0 if neither the word nor its stem is significant.

    A second pass covers the toxic texts that contain no significant word, such as those in a low-resource language.
    """
    context_hashes = (
        splitmix64_finalize(
            np.roll(words, 1).astype(np.uint64) << 32
            | np.roll(words, -1).astype(np.uint64)
        )
        >> 32
    )
    significance_threshold = np.log(len(stems) + 1)

    def compute_llrs(selection: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        llr_args = text_ids[selection], context_hashes[selection], is_toxic, len(stems)
        stem_ratios, toxic_counts = _log_likelihood_ratios(
            stems[words[selection]], *llr_args
        )
        return (
            _log_likelihood_ratios(words[selection], *llr_args)[0],
            (stem_ratios * (toxic_counts >= _MIN_STEM_MATCHES))[stems],
        )

    word_llr, stem_llr = compute_llrs(slice(None))
    association = np.where(
        np.maximum(word_llr, stem_llr)
        >= min(significance_threshold, word_llr.max(initial=0)),
        word_llr,
        0,
    )
    is_explained = is_toxic & (
        np.bincount(text_ids, association[words], len(is_toxic)) > 0
    )
    word_llr, stem_llr = compute_llrs(~is_explained[text_ids])
    return np.where(
        stem_llr >= significance_threshold,
        np.maximum(word_llr, association),
        association,
    )


def _log_likelihood_ratios(
    keys: np.ndarray,
    text_ids: np.ndarray,
    context_hashes: np.ndarray,
    is_toxic: np.ndarray,
    num_keys: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's log-likelihood ratio (0 unless it occurs mostly in toxic texts) and its count in toxic texts.

    A key counts once per distinct pair of neighbouring words, and at most twice per text. Without these caps, every
    rare word in a text that has many near-duplicates, or that focuses on one topic, would look toxic.
    """

    def count_distinct(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
        pairs = np.sort(
            keys[mask].astype(np.int64) << 32 | values[mask].astype(np.int64)
        )
        return np.bincount(pairs[run_start_mask(pairs)] >> 32, minlength=num_keys)

    in_toxic_text = is_toxic[text_ids]
    toxic_counts, clean_counts = (
        np.minimum(
            2 * count_distinct(text_ids, class_mask),
            count_distinct(context_hashes, class_mask),
        )
        for class_mask in (in_toxic_text, ~in_toxic_text)
    )
    base_rate = (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2)
    toxic_rate = np.clip(
        toxic_counts / np.maximum(toxic_counts + clean_counts, 1), 1e-9, 1 - 1e-9
    )
    llr = toxic_counts * np.log(toxic_rate / base_rate) + clean_counts * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    return np.where(toxic_rate > (1 + base_rate) / 2, llr, 0), toxic_counts


def _matrix_inverse_sqrt(gram: np.ndarray) -> np.ndarray:
    """Compute the Nystroem map, which projects kernel values to features whose dot products approximate the kernel."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(float))
    return eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )


def _fit_svm(
    features: np.ndarray, signed_weights: np.ndarray, target_margins: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss by Newton's method in the primal, and return its weights and bias.

    `signed_weights` encodes each example's label as the sign and its sample weight as the magnitude.
    `target_margins` gives the required margin for each example.
    """
    design = (
        np.column_stack([features, np.ones(len(features))])
        * np.sign(signed_weights)[:, None]
    )
    costs = _REGULARIZATION_STRENGTH * np.abs(signed_weights)

    def objective(weights: np.ndarray) -> float:
        return weights @ weights + costs @ np.square(
            np.maximum(target_margins - design @ weights, 0)
        )

    weights = np.zeros(design.shape[1])
    for _ in range(50):
        active = design @ weights < target_margins
        weighted = design[active] * costs[active, None]
        newton_solution = np.linalg.solve(
            weighted.T @ design[active] + np.eye(len(weights)),
            target_margins[active] @ weighted,
        )
        next_weights = min(
            (
                weights + 0.5**halvings * (newton_solution - weights)
                for halvings in range(12)
            ),
            key=objective,
        )
        if objective(next_weights) >= objective(weights) * (1 - 1e-4):
            break
        weights = next_weights
    return weights[:-1], float(weights[-1])
