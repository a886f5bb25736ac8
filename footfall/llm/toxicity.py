"""Toxicity scoring based on compression distance.

One zstandard dictionary is trained on toxic text and one on non-toxic text. Each short window of a
document is compressed with both, and is *flagged* if the toxic dictionary saves at least a given margin.
The margin and the mapping from flagged windows to a probability are calibrated by cross-validation.

Most of a toxic document is ordinary language, so zstandard's built-in trainer, which selects frequent
substrings, produces two dictionaries that differ mostly by noise. The custom trainer here selects
substrings that are frequent in one class and rare in the other.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.batches import batch_udf, sizes_to_offsets
from footfall.llm.corpus import prediction_report, read_corpus, read_training_labels
from footfall.llm.expressions import sanitize_text
from footfall.llm.logistic import fit_logistic, log_loss, sigmoid

TOXICITY_THRESHOLD = 0.7
# Minimum match length for the compressor.
MATCH_BYTES = 6
# Below 64 bytes, zstandard stores literals uncompressed, so each matched byte saves a full byte.
WINDOW_BYTES = 56
# Padding makes every window compressible. Without it, zstandard would emit a raw block when savings are small.
_PADDING = bytes(24)
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_ZSTD_PARAMETERS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": MATCH_BYTES,
    "window_log": 17,
    "hash_log": 16,
    "chain_log": 16,
    "search_log": 4,
}

# Minimum lift and log-likelihood ratio for an n-gram to count as discriminative for a class.
_MIN_LIFT, _MIN_EVIDENCE = 20, 6
_WORDS_PER_TEXT = 3
_NUM_FOLDS = 4


def _normalize_text(text: str) -> bytes:
    """Lowercase the text and return its words separated and surrounded by single spaces."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_NORMALIZATION_TABLE).split(), b""]
    )


def _make_compression_scorer(
    toxic_dict: bytes, non_toxic_dict: bytes
) -> Callable[[bytes], np.ndarray]:
    """Return a function that computes the bytes saved per window by the toxic dictionary over the non-toxic one."""

    def make_compressor(content: bytes) -> Callable[[bytes], bytes]:
        parameters = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMETERS)
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        return zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        ).compress

    compressors = make_compressor(toxic_dict), make_compressor(non_toxic_dict)

    def compute_savings(text: bytes) -> np.ndarray:
        starts = range(
            0, max(len(text) - MATCH_BYTES + 1, 1), WINDOW_BYTES - MATCH_BYTES + 1
        )
        windows = [text[start : start + WINDOW_BYTES] + _PADDING for start in starts]
        toxic_sizes, non_toxic_sizes = (
            np.fromiter(map(len, map(compress, windows)), int)
            for compress in compressors
        )
        return non_toxic_sizes - toxic_sizes

    return compute_savings


def _build_features(savings: Sequence[np.ndarray], margin: int) -> np.ndarray:
    """Build a feature row per text: intercept, log1p(flagged windows), sqrt(flagged share) and log(total windows)."""
    flagged, total = (
        np.array([((saved >= margin).sum(), len(saved)) for saved in savings])
        .reshape(-1, 2)
        .T
    )
    return np.column_stack(
        [
            np.ones(len(flagged)),
            np.log1p(flagged),
            np.sqrt(flagged / (total + 1)),
            np.log(total),
        ]
    )


class _DictionaryTrainer:
    """Trains dictionaries from an index of words and their ``MATCH_BYTES``-byte n-grams, built once for all folds."""

    def __init__(self, texts: Sequence[bytes]):
        word_ids: dict[bytes, int] = {}
        self.words_of = [
            np.array(
                [
                    word_ids.setdefault(word, len(word_ids))
                    for word in dict.fromkeys(text.split())
                ],
                np.int32,
            )
            for text in texts
        ]
        self.words = [b" %b " % word for word in word_ids]
        sizes = np.array([len(word) for word in self.words], int)
        ngram_counts = np.maximum(sizes - MATCH_BYTES + 1, 0)
        self.first_fragment = sizes_to_offsets(ngram_counts)
        self.word_at = np.repeat(np.arange(len(sizes), dtype=np.int32), ngram_counts)
        starts = (
            np.arange(len(self.word_at))
            + (sizes_to_offsets(sizes) - self.first_fragment)[self.word_at]
        )
        uint64_view = np.ndarray(
            sizes.sum(), ">u8", b"".join(self.words) + bytes(8), strides=1
        )
        self.fragment_at = np.unique(
            uint64_view[starts] >> np.uint64(64 - 8 * MATCH_BYTES), return_inverse=True
        )[1]

    def _frequencies(self, text_ids: np.ndarray) -> np.ndarray:
        word_ids = np.concatenate(
            [np.zeros(0, np.int32), *(self.words_of[text_id] for text_id in text_ids)]
        )
        return np.bincount(
            self.fragment_at,
            np.bincount(word_ids, minlength=len(self.words))[self.word_at],
        )

    def train(
        self, target_text_ids: np.ndarray, other_text_ids: np.ndarray, max_bytes: int
    ) -> bytes:
        """Build a dictionary from the discriminative substrings of each target text's top words, most frequent last."""
        target = self._frequencies(target_text_ids)
        other = self._frequencies(other_text_ids)
        prior = (target.sum() + 1) / (target.sum() + other.sum() + 2)
        total = np.maximum(target + other, 1)
        llr = target * np.log(np.maximum(target, 1) / (total * prior))
        llr += other * np.log(np.maximum(other, 1) / (total * (1 - prior)))
        is_discriminative = (llr >= _MIN_EVIDENCE) & (
            target / prior >= _MIN_LIFT * other / (1 - prior)
        )
        ngram_scores = np.where(is_discriminative, llr, 0)[self.fragment_at]
        word_scores = np.zeros(len(self.words))
        np.maximum.at(word_scores, self.word_at, ngram_scores)

        entries = Counter()
        for word_ids in (self.words_of[text_id] for text_id in target_text_ids):
            candidates = word_ids[word_scores[word_ids] > 0]
            for word_id in candidates[
                np.argsort(-word_scores[candidates], kind="stable")[:_WORDS_PER_TEXT]
            ]:
                mask = (
                    ngram_scores[
                        self.first_fragment[word_id] : self.first_fragment[word_id + 1]
                    ]
                    > 0
                )
                runs = np.flatnonzero(
                    np.diff(mask, prepend=False, append=False)
                ).reshape(-1, 2)
                entries.update(
                    self.words[word_id][start : end + MATCH_BYTES - 1]
                    for start, end in runs
                )
        # The byte 0xFF never occurs in UTF-8, so a match cannot span two dictionary entries.
        padding = b"\xff" * 8
        return (
            padding
            + b"\xff".join(entry for entry, _ in reversed(entries.most_common()))[
                -max_bytes:
            ]
            + padding
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The two dictionaries, the ``margin`` in bytes that flags a window, and the logistic regression weights."""

    toxic: bytes
    ordinary: bytes
    margin: int
    weights: np.ndarray

    def scorer(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that maps a batch of texts to toxicity probabilities."""
        savings_fn = _make_compression_scorer(self.toxic, self.ordinary)

        def score_batch(batch: pa.Array) -> pa.Array:
            texts = [_normalize_text(text) for text in batch.to_pylist()]
            probabilities = sigmoid(
                _build_features([savings_fn(text) for text in texts], self.margin)
                @ self.weights
            )
            return pa.array(
                np.where([text.isspace() for text in texts], 0.0, probabilities)
            )

        return score_batch


def _fit_model(
    texts: Sequence[bytes], labels: np.ndarray, dictionary_bytes: int
) -> ToxicityModel:
    """Train the dictionaries on all texts, and calibrate the margin and weights on out-of-fold savings."""
    trainer = _DictionaryTrainer(texts)
    folds = np.arange(len(texts)) % _NUM_FOLDS

    def train_dictionaries(train_mask: np.ndarray) -> tuple[bytes, bytes]:
        toxic = np.flatnonzero(train_mask & (labels == 1))
        non_toxic = np.flatnonzero(train_mask & (labels == 0))
        return trainer.train(toxic, non_toxic, dictionary_bytes), trainer.train(
            non_toxic, toxic, dictionary_bytes
        )

    fold_scorers = [
        _make_compression_scorer(*train_dictionaries(folds != fold))
        for fold in range(_NUM_FOLDS)
    ]
    savings = [
        fold_scorers[fold](text) for fold, text in zip(folds, texts, strict=True)
    ]
    features = {
        margin: _build_features(savings, margin) for margin in range(1, MATCH_BYTES)
    }
    weights = {
        margin: fit_logistic(matrix, labels) for margin, matrix in features.items()
    }
    best_margin = min(
        features,
        key=lambda margin: log_loss(features[margin] @ weights[margin], labels),
    )
    return ToxicityModel(
        *train_dictionaries(folds >= 0), best_margin, weights[best_margin]
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 8 << 20,
    dictionary_bytes: int = 64 << 10,
) -> ToxicityModel:
    """Train a model on the ``docs`` whose ``doc_id`` has ``label`` 1 (toxic) or 0 (non-toxic) in ``labels``.

    Whole texts are sampled by hash, up to ``max_documents`` and ``max_bytes`` per class.
    Other labels and null ids are skipped, and texts are deduplicated within each class. With no
    labelled texts, the model predicts 0.5 for every text that contains words.
    """
    ordered_labels = labels.select("doc_id", "label").orderBy(F.xxhash64("doc_id"))
    toxic, non_toxic = (
        ordered_labels.filter(F.col("label") == label).limit(max_documents)
        for label in (1, 0)
    )
    joined = docs.select("doc_id", "text").join(
        F.broadcast(toxic.union(non_toxic)), "doc_id"
    )
    texts = (
        joined.select("label", sanitize_text().alias("text"))
        .filter(F.octet_length("text") <= max_bytes)
        .distinct()
    )
    cum_bytes = F.sum(F.octet_length("text")).over(
        Window.partitionBy("label").orderBy(F.xxhash64("text"))
    )
    sample = texts.select("label", cum_bytes.alias("taken"), "text").filter(
        F.col("taken") <= max_bytes
    )
    rows = sorted(
        (label, cum_bytes, _normalize_text(text))
        for label, cum_bytes, text in sample.collect()
    )
    return _fit_model(
        [text for _, _, text in rows],
        np.array([label for label, _, _ in rows], int),
        dictionary_bytes,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 to ``docs``, replacing any existing column of that name.

    All rows are kept and only ``text`` is read, so identical texts get identical scores. Null texts and
    texts without words score 0. Every window is scored, so long texts are not truncated.
    """
    return docs.withColumn(
        "toxicity", batch_udf(model.scorer, "double", sanitize_text())
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_toxicity`` scores below ``threshold``, leaving them unchanged."""
    return docs.filter(batch_udf(model.scorer, "double", sanitize_text()) < threshold)


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the training labels of a corpus directory."""
    return train_toxicity_model(
        read_corpus(spark, data_dir), read_training_labels(spark, data_dir, "toxic")
    )


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted class, and whether its label was held out from training."""
    scored = score_toxicity(
        read_corpus(spark, data_dir), train_corpus_toxicity_model(spark, data_dir)
    )
    return prediction_report(scored, "toxicity", TOXICITY_THRESHOLD)
