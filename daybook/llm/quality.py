"""Document quality by labelling the line sequence of each text.

A linear-chain conditional random field marks every line as content or boilerplate; its
most likely labelling (Viterbi) gives the share of a text's words that lie in content
lines, and that share decides whether the document stays. Plain word statistics come along
and reject texts that are too short or mostly repeat themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.words import NOT_SPACE, Texts, mix, repeated, slices, span_hashes, windows

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
NOT_CONTINUED = (np.arange(256) & 0xC0) != 0x80     # bytes that begin a character
UPPER = np.zeros(256, bool)
UPPER[65:91] = True
DIGIT = np.zeros(256, bool)
DIGIT[48:58] = True
STOPS = np.zeros(256, bool)
STOPS[list(b"!?;:/\\={}[]_~^@+")] = True
NOT_NEWLINE = np.ones(256, bool)
NOT_NEWLINE[10] = False

LINE_FEATURES = ("always", "few_words", "long_words", "symbols", "capitals", "digits", "marks", "repeats")
MIN_WORDS = 50
SAMPLE_DOCUMENTS = 4000


@dataclass(frozen=True)
class LineModel:
    """Weights of the field: ``emit`` scores a line's features for content against
    boilerplate, ``stay`` is what two neighbouring lines with one label gain."""

    emit: tuple[float, ...]
    stay: float


# Used where no labelled documents of both kinds exist: few lines look like boilerplate.
PLAIN_MODEL = LineModel((2.0, -0.5, 0.0, -6.0, -4.0, -2.0, -4.0, -2.0), 0.5)


class Lines:
    """The lines with a word of a batch of texts, their features and the texts' statistics."""

    def __init__(self, texts: Texts):
        self.n = texts.n
        start, end, text = texts.spans()
        words = span_hashes(texts.data, start, end)
        self.words = np.bincount(text, minlength=texts.n)
        self.chars = texts.count(NOT_SPACE[texts.data] & NOT_CONTINUED[texts.data])
        self.symbols = texts.count(SYMBOLS[texts.data])
        self.repeats = np.bincount(text, self._in_repeats(words, text, 3), self.n).astype(np.int64)
        again = self._in_repeats(words, text, 8)

        low, high, self.text = texts.spans(NOT_NEWLINE)
        first = np.searchsorted(start, low)
        count = np.searchsorted(start, high) - first
        full = count > 0
        low, high, self.text, first, self.size = low[full], high[full], self.text[full], first[full], count[full]
        lines = span_hashes(texts.data, low, high)
        lines ^= mix(self.text.astype(np.uint64))
        seen = np.ones(len(lines), bool)
        seen[np.unique(lines, return_index=True)[1]] = False
        self.copies = np.bincount(self.text[seen], minlength=texts.n)

        def share(mark: np.ndarray) -> np.ndarray:
            if not len(low):
                return np.empty(0)
            edges = np.column_stack((low, np.minimum(high, len(mark) - 1))).ravel()
            total = np.add.reduceat(mark, edges, dtype=np.int64)[::2]
            total += np.where(high == len(mark), mark[-1], 0) * (high - 1 > low)
            return total / (high - low)

        data = texts.data
        length = (high - low) / np.maximum(self.size, 1)
        again_in_line = np.add.reduceat(again, first) / self.size if len(first) else np.empty(0)
        self.features = np.column_stack((
            np.ones(len(low)), self.size < 5, length > 14, np.minimum(1, 5 * share(SYMBOLS[data])),
            share(UPPER[data]), share(DIGIT[data]), np.minimum(1, 5 * share(STOPS[data])),
            np.maximum(seen, again_in_line)))

    def _in_repeats(self, words: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
        """1 for each word in a window of ``n`` words that its text holds twice or more."""
        grams, at = windows(words, text, n)
        twice = at[repeated(grams ^ mix(text[at].astype(np.uint64)))]
        again = np.zeros(len(words), np.int64)
        for k in range(n):
            again[twice + k] = 1
        return again

    def content_words(self, model: LineModel) -> np.ndarray:
        """For each text, the words in lines that the best labelling calls content."""
        scores = (self.features @ np.array(model.emit)).tolist()
        keep = np.zeros(len(scores), np.int64)
        cuts = np.flatnonzero(np.diff(self.text, prepend=-1, append=-1)).tolist() if len(scores) else []
        for a, b in zip(cuts, cuts[1:]):
            keep[a:b] = best_labels(scores[a:b], model.stay)
        return np.bincount(self.text, keep * self.size, self.n).astype(np.int64)


def best_labels(scores: list[float], stay: float) -> list[int]:
    """The most likely labels (1 content, 0 boilerplate) of a chain of lines.

    ``scores[i]`` is what line i adds if it is content; equal neighbours add ``stay``.
    """
    content, other, back = scores[0], 0.0, []
    for score in scores[1:]:
        to_content = content + stay >= other
        to_other = other + stay >= content
        back.append((to_content, to_other))
        content, other = (score + (content + stay if to_content else other),
                          other + stay if to_other else content)
    labels = [int(content >= other)]
    for to_content, to_other in reversed(back):
        labels.append(int(to_content) if labels[-1] else int(not to_other))
    return labels[::-1]


def settled(own: np.ndarray, pull: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """What each line's label looks like given its own score and all lines before it.

    Labels count as 1 and -1, and a value is the mean label. ``own`` comes from a line's score
    alone, and ``pull`` tells how strongly the line before it counts (0: another text). All
    lines are updated at once until none changes. The way of an update fades with distance, and
    a good ``guess`` needs few of them.
    """
    while True:
        before = np.append(0.0, guess[:-1]) * pull
        new = (own + before) / (1 + own * before)
        if not len(new) or np.abs(new - guess).max() < 1e-6:
            return new
        guess = new


def fit_lines(features: list[np.ndarray], labels: list[int], steps: int = 300, rate: float = 0.5,
              ridge: float = 1e-3) -> LineModel:
    """Fit the field to labelled texts by gradient ascent on its conditional likelihood.

    ``features`` holds one array of line features for each text, none of them empty. A text's
    label is that of all its lines; both kinds of text weigh the same in total.
    """
    size = np.array([len(rows) for rows in features])
    x = np.concatenate(features)
    y = np.array(labels, float)
    weight = np.repeat(np.where(y > 0, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) / size, size)
    y = np.repeat(y, size)
    follows = np.ones(len(x))               # 1 if the line before is of the same text
    follows[np.cumsum(size) - size] = 0.0
    followed = np.append(follows[1:], 0.0)
    emit, stay = np.zeros(len(LINE_FEATURES)), 0.0
    ahead = behind = np.zeros(len(x))
    for _ in range(steps):
        own = np.clip(np.tanh(x @ emit / 2), -1 + 1e-12, 1 - 1e-12)
        pull = np.tanh(stay / 2)
        ahead = settled(own, pull * follows, ahead)
        behind = settled(own[::-1], pull * followed[::-1], behind[::-1])[::-1]
        after = np.append(behind[1:], 0.0) * followed
        content = (1 + (ahead + pull * after) / (1 + pull * ahead * after)) / 2
        equal = (1 + (pull + ahead * after) / (1 + pull * ahead * after)) / 2
        emit += rate * 8 * (((y - content) * weight) @ x - ridge * emit)
        stay += rate * (float(((1 - equal) * followed * weight).sum()) - 0.1 * stay)
    return LineModel(tuple(map(float, emit)), float(stay))


def learn_lines(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LineModel:
    """Train the field on at most about ``sample`` documents of each quality label.

    ``labels`` holds (doc_id, quality 0 or 1). Only this training uses a sample, of whole
    texts; without documents of both kinds it returns ``PLAIN_MODEL``.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    sizes = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    if len(sizes) < 2:
        return PLAIN_MODEL
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("quality") == 1, sample / sizes[1]).otherwise(sample / sizes[0])
    chosen = known.where(draw < share).dropDuplicates(["doc_id"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = Lines(Texts(batch.column("text")))
            quality = batch.column("quality").to_pylist()
            cuts = np.searchsorted(found.text, np.arange(batch.num_rows + 1))
            rows = [(quality[i], found.features[a:b].astype("<f8").tobytes())
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_pydict({"quality": pa.array([q for q, _ in rows], pa.int32()),
                                              "features": pa.array([f for _, f in rows], pa.binary())})

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality").mapInArrow(
        measure, "quality int, features binary").collect()
    if len({r["quality"] for r in rows}) < 2:
        return PLAIN_MODEL
    rows.sort(key=lambda r: (r["quality"], bytes(r["features"])))
    width = len(LINE_FEATURES)
    return fit_lines([np.frombuffer(r["features"], "<f8").reshape(-1, width) for r in rows],
                     [r["quality"] for r in rows])


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, content_share double, kept boolean")


def judge(docs: DataFrame, model: LineModel, min_share: float = 0.5) -> DataFrame:
    """Add word statistics and the verdict ``kept`` to every document.

    ``docs`` needs a column ``text`` (null: no words) and may hold any others, which are
    kept; one named like a result column is replaced. ``base_failed`` marks texts of under
    50 words and those where over half of the words lie in repeated three-word windows. A
    document is kept if it passed that and at least ``min_share`` of its words lie in
    content lines. An empty table gives an empty result.
    """
    added = [x.split()[0] for x in MEASURES.split(", ")]
    docs = docs.drop(*added)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = Lines(Texts(batch.column("text")))
            failed = (found.words < MIN_WORDS) | (100 * found.repeats > 50 * found.words)
            share = found.content_words(model) / np.maximum(found.words, 1)
            values = (found.words, found.chars, found.symbols, found.copies, found.repeats, failed, share,
                      ~failed & (share >= min_share))
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, values)],
                                             [*batch.schema.names, *added])

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(measure, f"{fields}, {MEASURES}")
