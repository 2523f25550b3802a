"""Toxicity scores from a bidirectional GRU with attention over word and character inputs.

The network scores overlapping windows of a text, and the text's score is the maximum over them.

Labels are document-level, and may be caused by a few words among thousands, so training uses a
warm start. Spark finds the words and n-grams associated with toxic documents (cues), and logistic
regression assigns each a weight, which becomes one of the network's inputs. The cues also select
one representative window per document. The network and its embedding tables are trained on those
windows by backpropagation.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, log, when

from batledger.llm import recurrent
from batledger.llm.blocks import (
    TextBlock,
    iter_text_blocks,
    expand_group_indices,
    counts_to_offsets,
    per_text,
)
from batledger.llm.corpus import sample_labelled_documents, materialize, text_or_empty
from batledger.llm.logistic import fit_logistic, sigmoid
from batledger.llm.word_inputs import (
    CUE_INPUTS,
    INPUT_SIZE,
    Embeddings,
    Words,
    find_cue_indices,
)

THRESHOLD = 0.5
WINDOW, STRIDE = 32, 24

_HIDDEN_SIZE = 8
_BLOCK_BYTES = 1 << 20
_TRAINING_BATCH, _SCORING_BATCH = 64, 256
_MAX_TRAINING_WORD_BYTES = 64

# Log-likelihood ratio above which an association is significant, given the many features tested.
_MIN_EVIDENCE = 10

# Per-step decay rate, so the embedding tables retain only signal shared by many examples.
_EMBEDDING_WEIGHT_DECAY = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """The trained embeddings and network."""

    embeddings: Embeddings
    network: recurrent.Weights

    def score(self, block: TextBlock) -> dict[str, np.ndarray]:
        """Compute `score`, `n_windows` and `worst_word` for each text in a block."""
        words = Words.of(block)
        inputs = self.embeddings.inputs(words)
        windows = _Windows(words)
        log_odds = []
        for start in range(0, len(windows.text), _SCORING_BATCH):
            word_ids = windows.entries(slice(start, start + _SCORING_BATCH))
            log_odds.append(_forward(self.network, inputs, word_ids)[0])
        log_odds = np.concatenate(log_odds, dtype=float)
        top_windows = windows.best(log_odds)
        return {
            # Round because the last float32 digits depend on a window's position in its batch.
            "score": sigmoid(log_odds[top_windows]).round(6),
            "n_windows": windows.per_text,
            "worst_word": windows.first_word[top_windows],
        }


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 20_000,
    max_cues: int = 512,
    steps: int = 300,
) -> ToxicityModel:
    """Train a toxicity model on at most `max_rows` documents labelled 0 or 1 in `labels`.

    Full texts stay on the executors: only each document's cues and one window are collected. Null
    labels are skipped, identical texts are deduplicated and conflicting labels are averaged. With
    no labelled documents, the model scores every text 0.5.
    """
    sample_df = sample_labelled_documents(docs, labels, label_col, max_rows)
    n_partitions = docs.sparkSession.sparkContext.defaultParallelism
    with materialize(
        sample_df.repartition(n_partitions), base_rate=avg("label")
    ) as sample:
        cues, cue_log_odds = _select_toxic_cues(
            sample.rows, sample.measured["base_rate"] or 0, max_cues
        )
        embeddings = Embeddings.starting_from(
            cues, _fit_cue_weights(sample.rows, cues, cue_log_odds)
        )
        examples = _select_training_windows(sample.rows, embeddings)
    return ToxicityModel(
        embeddings, _train(examples, embeddings, steps if examples else 0)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score all windows of every text, in one scan without a shuffle.

    Returns one row per input row with `doc_id`, `score` (0 to 1), `predicted` (1 if the score is at
    least `threshold`), `n_windows` and `worst_word`, the zero-based word offset of the first
    highest-scoring window.

    Null or empty text is scored as one empty window. Null ids and duplicate rows are processed
    normally, extra columns are ignored, and empty input returns an empty result.
    """
    fields = {"score": pa.float64(), "n_windows": pa.int64(), "worst_word": pa.int64()}
    scores = per_text(model.score, fields, text_or_empty(), _BLOCK_BYTES)
    return docs.select("doc_id", scores.alias("s")).select(
        "doc_id",
        "s.score",
        (col("s.score") >= threshold).cast("int").alias("predicted"),
        "s.n_windows",
        "s.worst_word",
    )


class _Windows:
    """Overlapping sliding windows over the texts in a block, at least one per text."""

    def __init__(self, words: Words) -> None:
        word_counts = words.spans.per_text
        self.per_text = 1 + np.maximum(0, -((WINDOW - word_counts) // STRIDE))
        self.text, window_idx = expand_group_indices(self.per_text)
        self.first_word = window_idx * STRIDE
        self.starts = counts_to_offsets(word_counts)[self.text] + self.first_word
        self.sizes = np.minimum(word_counts[self.text] - self.first_word, WINDOW)
        self._entry = np.r_[words.entry, -1]

    def entries(self, window_slice: slice = slice(None)) -> np.ndarray:
        """Return the word id at each (step, window), or -1 for padding."""
        steps = np.arange(WINDOW)[:, None]
        return self._entry[
            np.where(
                steps < self.sizes[window_slice], self.starts[window_slice] + steps, -1
            )
        ]

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window, taking the first on ties."""
        return np.lexsort((-scores, self.text))[counts_to_offsets(self.per_text)[:-1]]


def _forward(
    network: recurrent.Weights, inputs: np.ndarray, word_ids: np.ndarray
) -> tuple:
    return recurrent.forward(
        network, inputs.take(word_ids, axis=1).swapaxes(0, 1), word_ids >= 0
    )


def _select_toxic_cues(
    sample_df: DataFrame, base_rate: float, max_cues: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted hashes and log-odds of the words and n-grams most associated with toxicity."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in iter_text_blocks(batch["text"], 2 * _BLOCK_BYTES):
                words = Words.of(block)
                (hashes, feature_word_ids), (word_ids, text_idx) = (
                    words.features(),
                    words.uses(),
                )
                toxic_counts = np.bincount(
                    word_ids, batch["label"][rows].to_numpy()[text_idx]
                )
                hashes, feature_ids = np.unique(hashes, return_inverse=True)
                totals = (
                    np.bincount(feature_ids, n[feature_word_ids])
                    for n in (np.bincount(word_ids), toxic_counts)
                )
                columns = [hashes, *(total.astype(float) for total in totals)]
                yield pa.record_batch(columns, ["hash", "uses", "toxic"])

    def llr_term(observed: Column, prior: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (col("uses") * prior))
        ).otherwise(0)

    n_toxic = col("toxic")
    n_clean = col("uses") - col("toxic")
    cues_df = (
        sample_df.mapInArrow(count_features, "hash long, uses double, toxic double")
        .groupBy("hash")
        .agg(F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic"))
        .filter(n_toxic > col("uses") * (1 + base_rate) / 2)
        .withColumn(
            "evidence", llr_term(n_toxic, base_rate) + llr_term(n_clean, 1 - base_rate)
        )
        .filter(col("evidence") > _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "hash")
        .limit(max_cues)
    )
    log_odds_by_hash = dict(
        sorted(cues_df.select("hash", log((n_toxic + 0.5) / (n_clean + 0.5))).collect())
    )
    return np.array(list(log_odds_by_hash), np.int64), np.array(
        list(log_odds_by_hash.values())
    )


def _fit_cue_weights(
    sample_df: DataFrame, cues: np.ndarray, cue_log_odds: np.ndarray
) -> np.ndarray:
    """Fit cue weights jointly, to downweight cues that merely co-occur with predictive ones.

    Cues with larger marginal log-odds get a smaller L2 penalty (Wang and Manning, 2012).
    """

    def detect_cues(block: TextBlock) -> dict[str, list]:
        words = Words.of(block)
        (hashes, feature_word_ids), (word_ids, text_idx) = (
            words.features(),
            words.uses(),
        )
        cue_idx = find_cue_indices(cues, hashes)
        feature_word_ids = feature_word_ids[cue_idx >= 0]
        cue_idx = cue_idx[cue_idx >= 0]
        starts = np.searchsorted(word_ids, feature_word_ids)
        match_idx, offsets = expand_group_indices(
            np.searchsorted(word_ids, feature_word_ids, "right") - starts
        )
        has_cue = np.zeros((len(block), len(cues)), bool)
        has_cue[text_idx[starts[match_idx] + offsets], cue_idx[match_idx]] = True
        return {"present": [row.tobytes() for row in has_cue]}

    cue_mask = per_text(
        detect_cues, {"present": pa.binary()}, col("text"), _BLOCK_BYTES
    )["present"]
    rows = sorted(sample_df.select(cue_mask, "label").collect())
    design_matrix = np.frombuffer(b"".join(row[0] for row in rows), bool).reshape(
        len(rows), len(cues)
    )
    return fit_logistic(
        design_matrix, np.array([row.label for row in rows]), ridge=4 / cue_log_odds**2
    )[1]


def _select_training_windows(
    sample_df: DataFrame, embeddings: Embeddings
) -> list[tuple[bytes, float]]:
    """Return the text of each document's window with the highest total cue weight, and its label.

    Words are truncated to `_MAX_TRAINING_WORD_BYTES` to bound the data collected to the driver.
    """

    def select_windows(block: TextBlock) -> dict[str, list]:
        words = Words.of(block)
        windows = _Windows(words)
        spans = words.spans
        raw = words.block.data.tobytes()
        weights = np.r_[embeddings.cue_inputs(words).sum(axis=0), 0]
        # Break ties with hash-based jitter, so clean texts don't always yield their first window.
        weights[:-1] += words.wholes * 1e-25
        top_windows = windows.best(weights[windows.entries()].sum(axis=0))
        ends = np.minimum(spans.ends, spans.starts + _MAX_TRAINING_WORD_BYTES)
        slices = (
            slice(start, start + n)
            for start, n in zip(windows.starts[top_windows], windows.sizes[top_windows])
        )
        return {
            "window": [
                b" ".join(
                    raw[a:b]
                    for a, b in zip(
                        spans.starts[word_slice].tolist(), ends[word_slice].tolist()
                    )
                )
                for word_slice in slices
            ]
        }

    window = per_text(
        select_windows, {"window": pa.binary()}, col("text"), _BLOCK_BYTES
    )["window"]
    return sorted(
        (bytes(text), label)
        for text, label in sample_df.select(window, "label").collect()
    )


def _train(
    examples: list[tuple[bytes, float]], embeddings: Embeddings, steps: int
) -> recurrent.Weights:
    """Minimize log loss on random mini-batches, updating the embedding tables in place."""
    rng = np.random.default_rng(0)
    network = recurrent.init_weights(INPUT_SIZE, _HIDDEN_SIZE, rng)
    recurrent.bias_attention_to_inputs(network, CUE_INPUTS)
    optimizer = recurrent.Adam(network, rate=0.01)
    embedding_optimizer = recurrent.Adam(
        embeddings.tables, rate=0.001, decay=_EMBEDDING_WEIGHT_DECAY
    )
    for _ in range(steps):
        batch_idx = rng.integers(len(examples), size=_TRAINING_BATCH)
        texts, labels = zip(*(examples[i] for i in batch_idx))
        words = Words.of(TextBlock.of(texts))
        inputs = embeddings.inputs(words)
        word_ids = _Windows(words).entries()
        log_odds, backward = _forward(network, inputs, word_ids)
        gradients, d_steps = backward(
            (sigmoid(log_odds) - np.float32(labels)) / len(labels)
        )
        d_inputs = np.zeros_like(inputs)
        for d_feature, d_feature_steps in zip(d_inputs, d_steps.swapaxes(0, 1)):
            np.add.at(d_feature, word_ids.ravel(), d_feature_steps.ravel())
        optimizer.step(gradients)
        embedding_optimizer.step(embeddings.gradients(words, d_inputs))
    return network
