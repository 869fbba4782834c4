"""Document quality by labelling the sequence of lines as content or boilerplate.

A linear-chain conditional random field scores each line by its own features and
each step from one line to the next. Viterbi decoding picks the best labels for
the whole document, and the share of its words that lies in content lines
decides whether the document stays. Only documents come with labels; those of
their lines are found while the field is fitted.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.batches import keep_rows, map_column

WHITE_SPACE = " \t\n\r\v\f"
SYMBOLS = "#*$%&|<>"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
FEATURES = (
    "constant", "few words", "log words", "symbols per word", "capitals share", "distinct words for the length",
    "one-letter-case changes", "mean word length", "repeats an earlier line", "first line", "last line", "ends a sentence",
)
BOILERPLATE, CONTENT = 0, 1
#: Least share of a kept document's words that lies in content lines.
LEAST_CONTENT = 0.5


def line_features(text: str) -> list[tuple[int, list[float]]]:
    """The number of words and the features of every line that has a word."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    seen: set[str] = set()
    out = []
    for at, line in enumerate(lines):
        words = line.split()
        n = len(words) or 1
        letters = len(line) - line.count(" ")
        symbols = sum(map(line.count, SYMBOLS)) + line.count("!")
        capitals = sum(map(str.isupper, words))
        distinct = len(set(words))
        steps = sum(map(str.__eq__, words, words[1:]))
        out.append((n, [
            1.0, float(n < 4), np.log1p(n) / 5, min(symbols / n, 4.0), capitals / n, distinct / n**0.9,
            steps / n, min(letters / n / 10, 3.0), float(line in seen), float(at == 0), float(at == len(lines) - 1),
            float(line.rstrip()[-1:] in ".!?…"),
        ]))
        seen.add(line)
    return out


@dataclass(frozen=True)
class LineModel:
    """Weights by feature and label, and scores of steps between labels."""

    weights: np.ndarray
    steps: np.ndarray

    def best_labels(self, features: np.ndarray) -> list[int]:
        """The best sequence of labels for lines with these features, one row a line."""
        scores = (features @ self.weights).tolist()
        (stay0, to1), (to0, stay1) = self.steps.tolist()
        best0, best1 = scores[0]
        back = []
        for own0, own1 in scores[1:]:
            from0, from1 = best0 + stay0 >= best1 + to0, best0 + to1 > best1 + stay1
            back.append((0 if from0 else 1, 0 if from1 else 1))
            best0, best1 = (
                own0 + (best0 + stay0 if from0 else best1 + to0),
                own1 + (best0 + to1 if from1 else best1 + stay1),
            )
        labels = [CONTENT if best1 > best0 else BOILERPLATE]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]

    def content_share(self, lines: list[tuple[int, list[float]]]) -> float:
        """The share of words in lines that the best sequence of labels calls content; 0 without lines."""
        if not lines:
            return 0.0
        labels = self.best_labels(np.array([features for _, features in lines]))
        return sum(n * label for (n, _), label in zip(lines, labels)) / sum(n for n, _ in lines)


def fit(sequences: list[tuple[np.ndarray, np.ndarray]], rounds: int = 200, rate: float = 0.1, decay: float = 1e-3) -> LineModel:
    """Maximise the conditional likelihood of line labels.

    ``sequences`` holds a matrix of line features and the labels of these lines, for each. The gradient comes
    from the forward and backward sums, for all sequences at once; steps follow the Adam rule.
    """
    n, longest, width = len(sequences), max(len(lines) for lines, _ in sequences), len(FEATURES)
    x, real, truth = np.zeros((n, longest, width)), np.zeros((n, longest), bool), np.zeros((n, longest, 2))
    for i, (lines, labels) in enumerate(sequences):
        x[i, : len(lines)], real[i, : len(lines)], truth[i, : len(lines)] = lines, True, np.eye(2)[labels]
    pairs = real[:, 1:] & real[:, :-1]
    seen_steps = np.einsum("ntj,ntk->jk", truth[:, :-1], truth[:, 1:])
    weights = np.zeros(width * 2 + 4)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for turn in range(1, rounds + 1):
        own = x @ weights[:-4].reshape(width, 2) * real[..., None]
        steps = weights[-4:].reshape(2, 2)
        forward, backward = own.copy(), np.zeros_like(own)
        for t in range(1, longest):
            reach = np.logaddexp(forward[:, t - 1, :1] + steps[0], forward[:, t - 1, 1:] + steps[1])
            forward[:, t] = np.where(real[:, t, None], reach + own[:, t], forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            ahead = own[:, t + 1] + backward[:, t + 1]
            reach = np.logaddexp(ahead[:, :1] + steps[:, 0], ahead[:, 1:] + steps[:, 1])
            backward[:, t] = np.where(real[:, t + 1, None], reach, 0.0)
        total = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])[:, None, None]
        marginal = np.exp(forward + backward - total) * real[..., None]
        joint = np.exp(
            forward[:, :-1, :, None] + steps + (own + backward)[:, 1:, None, :] - total[..., None]
        ) * pairs[..., None, None]
        gradient = np.r_[np.einsum("ntf,ntk->fk", x, truth - marginal).ravel(), (seen_steps - joint.sum((0, 1))).ravel()]
        gradient = gradient / real.sum() - decay * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weights = weights + rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)
    return LineModel(weights[:-4].reshape(width, 2), weights[-4:].reshape(2, 2))


def mixed_sequences(good: list[tuple], bad: list[tuple]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The sequences of lines, every other good one joined with a bad one, so that steps between the labels are seen.

    Each is a matrix of features and the labels. Where two are joined, no line is the first or the last.
    """
    sequences = good[1::2] + bad[1::2]
    ends = [FEATURES.index("first line"), FEATURES.index("last line")]
    for at, pair in enumerate(zip_longest(good[::2], bad[::2])):
        parts = [part for part in (pair if at % 2 else pair[::-1]) if part is not None]
        features, labels = (np.concatenate(each) for each in zip(*parts))
        if len(parts) == 2:
            seam = len(parts[0][0])
            features[seam - 1 : seam + 1, ends] = 0.0
        sequences.append((features, labels))
    return sequences


def fit_hidden(documents: list[tuple[np.ndarray, int]], passes: int = 2) -> LineModel:
    """Fit on documents whose lines have no labels of their own, only the document has.

    At first each line takes its document's label. In each further pass, lines take the labels that the model
    gives them by their own features, without their neighbours, as long as most lines of the document keep the
    document's label. It ends when no label changes.
    """
    labels = [np.full(len(features), quality) for features, quality in documents]
    for _ in range(passes):
        kinds = [[(features, own) for (features, quality), own in zip(documents, labels) if quality == kind] for kind in (CONTENT, BOILERPLATE)]
        model = fit(mixed_sequences(*kinds))
        found = [(features @ model.weights).argmax(1) for features, _ in documents]
        found = [new if 2 * (new == quality).sum() > len(new) else old for new, old, (_, quality) in zip(found, labels, documents)]
        if all(map(np.array_equal, found, labels)):
            break
        labels = found
    return model


def train(docs: DataFrame, labels: DataFrame, per_label: int = 1500, stretch: int = 60) -> LineModel | None:
    """Fit the line model on at most ``per_label`` labelled documents of each quality.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). The sample is the documents with the lowest hash of
    their id, so it is spread over all of them and is the same each time. All their lines are used, in stretches of
    ``stretch`` lines, so that one long document doesn't set the size of all. The bound holds for the fit alone. Returns None when either quality has no document with a word.
    """
    chosen = None
    for quality in (0, 1):
        some = labels.filter(F.col("quality") == quality).select("doc_id", "quality")
        some = some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        chosen = some if chosen is None else chosen.union(some)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def convert(values: list) -> tuple:
        return ([[x for _, features in line_features(text or "") for x in features] for text in values],)

    rows = map_column(texts, "text", lambda: convert, "features array<float>", ["doc_id", "quality"]).collect()
    rows = sorted(row for row in rows if row.features)
    if {row.quality for row in rows} != {0, 1}:
        return None
    size = stretch * len(FEATURES)
    parts = [(row.features[at : at + size], row.quality) for row in rows for at in range(0, len(row.features), size)]
    return fit_hidden([(np.array(features).reshape(-1, len(FEATURES)), quality) for features, quality in parts])


def repeated_window_words(words: list, size: int = 3) -> int:
    """How many words lie in a window of ``size`` words that occurs more than once."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + size - max(at, end)
            end = at + size
    return covered


def measure(text: str | None, model: LineModel | None) -> tuple:
    """The columns of :func:`judge` for one text."""
    text = text or ""
    words = text.encode().split()
    n_words, repeated = len(words), repeated_window_words(words)
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    failed = n_words < 50 or 100 * repeated > 50 * n_words
    share = model.content_share(line_features(text)) if model else 1.0
    return (
        n_words, len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), repeated, failed, not failed and share >= LEAST_CONTENT, share,
    )


def judge(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """Counts and the verdict for every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (under 50 words, or over half of them in repeated three-word windows), ``kept`` and
    ``content_share``. A null or empty text has no words and fails. Without a model only the base rules
    decide. Repeated rows each give a row; other columns are not read.
    """
    return map_column(
        docs, "text", lambda: lambda texts: zip(*(measure(text, model) for text in texts)) if texts else [[]] * 8,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,"
        " kept boolean, content_share double",
    )


def keep_good(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """The documents that :func:`judge` keeps, with all their columns."""
    return keep_rows(docs, "text", lambda: lambda texts: [measure(text, model)[6] for text in texts])
