"""Quality rules for documents: text counts, and a line labeller that finds boilerplate.

A linear-chain conditional random field labels each line of a text as content or boilerplate, from
features of the line and the label of the line before. The share of content decides whether the
document stays. It is trained on documents whose quality is known: lines take their document's label.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\r\v\f"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5

# Documents with known quality that the line labeller is trained on.
TRAINING_DOCUMENTS = 2000
# Lines of such a document that are learned from: all, or this many in a row of a longer one.
TRAINING_LINES = 2000

_VERDICT = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "content_share double, base_failed boolean, kept boolean"
)


@dataclass(frozen=True)
class LineModel:
    """Log-linear scores: ``emit[feature, label]`` and ``step[previous label, label]``; label 1 is content."""

    emit: np.ndarray
    step: np.ndarray


def _words(text: str) -> list[bytes]:
    return text.encode().split()


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window which occurs at least twice, the first occurrence included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = np.zeros(len(words), bool)
    starts = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    for shift in range(3):
        covered[shift : shift + len(windows)] |= starts
    return int(covered.sum())


def line_features(line: str, seen_before: bool) -> tuple[float, ...]:
    """Features of one line with at least one word, each between 0 and 1."""
    words = line.split() or [line]
    n = len(words)
    letters = sum(map(str.isalpha, words))
    return (
        1.0,
        n < 5,
        n < 15,
        min(1.0, sum(map(line.count, SYMBOLS)) / n),
        sum(map(str.isupper, words)) / n,
        1 - len(set(words)) / n,
        letters / n,
        min(1.0, (line.count("!") + line.count("?")) / n),
        words[-1][-1] in ".!?:;\"'",
        seen_before,
    )


def _lines(text: str) -> tuple[list[str], list[bool]]:
    """The lines with a word, and for each whether it equals an earlier one."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    seen: set[str] = set()
    again = []
    for line in lines:
        again.append(line in seen)
        seen.add(line)
    return lines, again


def best_labels(emitted: np.ndarray, step: np.ndarray) -> np.ndarray:
    """The likeliest label sequence (Viterbi) for line scores ``emitted[line, label]``."""
    (s00, s01), (s10, s11) = step.tolist()
    came_from = []
    scores = emitted.tolist()
    a, b = scores[0]
    for x, y in scores[1:]:
        to_a, to_b = b + s10 > a + s00, b + s11 >= a + s01
        came_from.append((to_a, to_b))
        a, b = (b + s10 if to_a else a + s00) + x, (b + s11 if to_b else a + s01) + y
    label = b >= a
    labels = [label]
    for back in reversed(came_from):
        label = back[label]
        labels.append(label)
    return np.array(labels[::-1], bool)


def judge(text: str | None, model: LineModel) -> tuple:
    """Counts and verdict of one whole text, in the order of the verdict's fields."""
    text = text or ""
    words = _words(text)
    lines, again = _lines(text)
    n_repeat = repeated_words(words)
    share = 0.0
    if lines:
        found = np.array([line_features(line, seen) for line, seen in zip(lines, again)], float)
        sizes = np.fromiter(map(len, lines), float, len(lines))
        share = float(sizes @ best_labels(found @ model.emit, model.step) / sizes.sum())
    failed = len(words) < MIN_WORDS or 100 * n_repeat > MAX_REPEATED_PERCENT * len(words)
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        sum(again),
        n_repeat,
        share,
        failed,
        not failed and share >= MIN_CONTENT_SHARE,
    )


def verdict(text: str, model: LineModel) -> Column:
    """The verdict on the text column named ``text``, as a struct. Null and empty texts are rejected."""

    @F.pandas_udf(_VERDICT)
    def judged(texts: pd.Series) -> pd.DataFrame:
        names = [field.split()[0] for field in _VERDICT.split(", ")]
        return pd.DataFrame([judge(t, model) for t in texts], columns=names)

    return judged(F.col(text).cast("string"))


def train(sequences: list[tuple[np.ndarray, int]], rounds: int = 8, rate: float = 0.5, decay: float = 1e-3) -> LineModel:
    """Fit by stochastic ascent on the conditional likelihood of whole label sequences.

    ``sequences``: per document its lines' features and the label all of its lines take.
    Without examples of both labels every line counts as content.
    """
    width = len(line_features("a", False))
    emit, step = np.zeros((width, 2)), np.zeros((2, 2))
    if len({label for _, label in sequences}) < 2:
        return LineModel(emit, step)
    seen_emit, seen_step = np.full_like(emit, 1e-6), np.full_like(step, 1e-6)
    for _ in range(rounds):
        for found, label in sequences:
            expected, moves = _expected(found @ emit, step)
            up_emit = found.T @ (np.eye(2)[label] - expected) / len(found) - decay * emit
            up_step = -moves
            up_step[label, label] += len(found) - 1
            up_step = up_step / len(found) - decay * step
            seen_emit += up_emit**2
            seen_step += up_step**2
            emit += rate * up_emit / np.sqrt(seen_emit)
            step += rate * up_step / np.sqrt(seen_step)
    return LineModel(emit, step)


def _expected(emitted: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each line and expected label steps (forward-backward, scaled)."""
    n = len(emitted)
    local = np.exp(emitted - emitted.max(axis=1, keepdims=True))
    moves = np.exp(step - step.max())
    ahead, back = np.empty((n, 2)), np.ones((n, 2))
    ahead[0] = local[0] / local[0].sum()
    for i in range(1, n):
        ahead[i] = (ahead[i - 1] @ moves) * local[i]
        ahead[i] /= ahead[i].sum()
    for i in range(n - 2, -1, -1):
        back[i] = moves @ (local[i + 1] * back[i + 1])
        back[i] /= back[i].sum()
    single = ahead * back
    single /= single.sum(axis=1, keepdims=True)
    pairs = ahead[:-1, :, None] * moves * (local[1:] * back[1:])[:, None, :]
    return single, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def fit_line_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS, max_lines: int = TRAINING_LINES
) -> LineModel:
    """Train on at most ``max_documents`` documents with known ``quality`` (0 or 1), picked by hash.

    Of a document with more than ``max_lines`` lines, as many in a row are used, from a line that the hash of
    its text picks. So the driver gets at most ``max_documents`` times ``max_lines`` lines. Of rows that
    share an id, the first text counts.
    """
    picked = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "quality")
        .limit(max_documents)
    )

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        def of_text(text: str) -> list[float]:
            lines = list(zip(*_lines(text)))
            first = crc32(text.encode()) % max(1, len(lines) - max_lines + 1)
            return [float(x) for line, seen in lines[first : first + max_lines] for x in line_features(line, seen)]

        return texts.map(of_text)

    rows = (
        docs.where("text is not null")
        .select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "quality", features("text").alias("found"))
        .collect()
    )
    width = len(line_features("a", False))
    rows = sorted((r.doc_id, r.quality, r.found) for r in rows if r.found)
    order = np.random.default_rng(0).permutation(len(rows))
    return train([(np.array(rows[i][2]).reshape(-1, width), rows[i][1]) for i in order])


def judge_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the text counts, ``content_share``, ``base_failed``, ``kept``.

    Texts are judged alone, so that copies get equal verdicts. Null texts count as empty and are
    rejected; an empty table gives no rows; other columns are ignored.
    """
    return docs.select("doc_id", verdict("text", model).alias("verdict")).select("doc_id", "verdict.*")


def keep_content(docs: DataFrame, model: LineModel) -> DataFrame:
    """The rows of ``docs`` whose text is kept, with the columns of ``docs``."""
    return docs.where(verdict("text", model)["kept"])


def document_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts on the documents table, by a labeller trained on the labels table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return judge_documents(docs, fit_line_model(docs, spark.read.parquet(f"{root}/labels.parquet")))
