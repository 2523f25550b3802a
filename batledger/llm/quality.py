"""Document quality classifier: a small, interpretable rule ensemble over full-text features."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from batledger.llm.blocks import TextBlock, byte_class, per_text
from batledger.llm.corpus import sample_labelled_documents, text_or_empty
from batledger.llm.repetition import measure_repetition
from batledger.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble

THRESHOLD = 0.7

_CHARACTER_SHARES = {
    "upper_share": byte_class(string.ascii_uppercase.encode()),
    "digit_share": byte_class(string.digits.encode()),
    "punctuation_share": byte_class(string.punctuation.encode()),
    "stop_share": byte_class(b".,;:"),
    "exclamation_share": byte_class(b"!?"),
}
_REPEAT_SHARES = [
    "dup_line_share",
    "top_2gram_share",
    "dup_5gram_share",
    "dup_10gram_share",
]
_NEWLINE = byte_class(b"\n")

FEATURE_NAMES = [
    "n_words",
    "mean_word_length",
    "words_per_line",
    "short_word_share",
    "stutter_share",
    "symbol_share",
    *_CHARACTER_SHARES,
    *_REPEAT_SHARES,
]


def extract_text_features(text: Column) -> Column:
    """Compute a struct of `FEATURE_NAMES` over the full text; all are 0 for null or empty text."""
    return per_text(
        _compute_block_features, dict.fromkeys(FEATURE_NAMES, pa.float64()), text
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 20_000,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most `max_rows` documents labelled 0 or 1 in `labels`.

    Null labels are skipped, texts are deduplicated and conflicting labels are averaged. With no
    labelled documents, the model has no rules and scores every text 0.5.
    """
    sample_df = sample_labelled_documents(docs, labels, label_col, max_rows)
    features_df = sample_df.select(
        "label", extract_text_features(col("text")).alias("s")
    )
    rows = np.array(sorted(features_df.select("label", "s.*").collect()))
    rows = rows.reshape(-1, 1 + len(FEATURE_NAMES))
    return fit_rule_ensemble(FEATURE_NAMES, rows[:, 1:], rows[:, 0])


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1) and `predicted` (1 if `score >= threshold`).

    The score depends only on the full text; null counts as empty. Null ids and duplicate rows
    are processed normally, other columns are ignored, and empty input gives an empty result.
    """
    features_df = docs.select(
        "doc_id", extract_text_features(text_or_empty()).alias("s")
    )
    scored_df = features_df.select("doc_id", model.score(col("s")).alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def keep_good_documents(
    docs: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows where `score_quality` predicts 1, keeping all columns. Requires no shuffle."""
    features_df = docs.select(
        struct("*").alias("row"), extract_text_features(text_or_empty()).alias("s")
    )
    return features_df.filter(model.score(col("s")) >= threshold).select("row.*")


def _compute_block_features(block: TextBlock) -> dict[str, np.ndarray]:
    metrics = measure_repetition(block)
    words = block.words()
    hashes = block.hashes(words)
    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        words.text[1:] == words.text[:-1]
    )
    n_words = np.maximum(metrics["n_words"], 1)
    n_chars = np.maximum(metrics["word_chars"], 1)
    return {
        **metrics,
        **{
            name: block.count(char_class) / n_chars
            for name, char_class in _CHARACTER_SHARES.items()
        },
        "mean_word_length": metrics["word_chars"] / n_words,
        "words_per_line": metrics["n_words"] / (block.count(_NEWLINE) + 1),
        "short_word_share": words.total(words.ends - words.starts <= 3) / n_words,
        "stutter_share": words.total(repeats_previous) / n_words,
        "symbol_share": metrics["n_symbols"] / n_chars,
    }
