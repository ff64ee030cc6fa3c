"""Language identification with a convolutional network over bytes.

Filters of several widths slide over a window of bytes; the strongest response of each filter
anywhere in the window feeds a softmax over the languages.  As the input is bytes, a filter is
a table of weights by offset and byte, and applying it means looking up and adding.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.frames import map_texts

WIDTHS = (2, 3, 4)
#: Filters of each width, and bytes in a window.
FILTERS = 16
WINDOW = 256
#: Labelled documents that training reads at most, and passages taken from each.
TRAINING_DOCUMENTS = 6000
PASSAGES = 3
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


@dataclass
class Network:
    languages: list[str]
    filters: list[np.ndarray]
    offsets: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest response of each filter in each window, and its position."""
        strongest, places = [], []
        for table in self.filters:
            size = windows.shape[1] - len(table) + 1
            total = table[0][windows[:, :size]]
            for i in range(1, len(table)):
                total += table[i][windows[:, i:i + size]]
            places.append(total.argmax(axis=1))
            strongest.append(total.max(axis=1))
        return np.maximum(np.concatenate(strongest, axis=1) + self.offsets, 0), places

    def probabilities(self, responses: np.ndarray) -> np.ndarray:
        scores = responses @ self.output + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    @cached_property
    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Weights by pair of bytes: of each filter's first two bytes, and of those that follow.

        The response of every filter is then one sum of two rows, whatever its width."""
        first = np.concatenate([table[0][:, None] + table[1] for table in self.filters], axis=2)
        none = np.zeros((1, FILTERS), np.float32)
        rest = np.concatenate([(table[2] if len(table) > 2 else none)[:, None] + (table[3] if len(table) > 3 else none)
                               + np.zeros((256, 256, 1), np.float32) for table in self.filters], axis=2)
        return first.reshape(65536, -1), rest.reshape(65536, -1)

    def quick_responses(self, windows: np.ndarray) -> np.ndarray:
        """The strongest responses without their positions, looked up by pairs of bytes."""
        first, rest = self.pair_tables
        data = np.pad(windows, ((0, 0), (0, 1))).T.astype(np.intp)
        pairs = data[:-1] * 256 + data[1:]
        total = first.take(pairs[:-2], axis=0)
        total += rest.take(pairs[2:], axis=0)
        strongest = total[:-1].max(axis=0)
        # The last places have room for the narrower filters only.
        np.maximum(strongest[:, :2 * FILTERS], total[-1, :, :2 * FILTERS], out=strongest[:, :2 * FILTERS])
        np.maximum(strongest[:, :FILTERS], first.take(pairs[-2], axis=0)[:, :FILTERS], out=strongest[:, :FILTERS])
        return np.maximum(strongest + self.offsets, 0)

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Probability of each language for whole texts: the mean over their windows, by length."""
        counts = np.array([max(1, -(-len(x) // WINDOW)) for x in texts])
        data = b"".join(x.ljust(n * WINDOW, b"\0") for x, n in zip(texts, counts.tolist(), strict=True))
        windows = np.frombuffer(data, np.uint8).reshape(-1, WINDOW)
        found = np.concatenate([self.probabilities(self.quick_responses(windows[i:i + 64]))
                                for i in range(0, len(windows), 64)])
        weights = np.full(len(windows), WINDOW, np.float32)
        last = np.cumsum(counts) - 1
        weights[last] = [max(1, len(x) - (n - 1) * WINDOW) for x, n in zip(texts, counts.tolist(), strict=True)]
        starts = last + 1 - counts
        return np.add.reduceat(found * weights[:, None], starts) / np.add.reduceat(weights, starts)[:, None]


def fit(passages: list[bytes], labels: list[str], epochs: int = 10, rate: float = 0.01, seed: int = 7) -> Network:
    """Train on labelled passages with Adam; languages count equally however often they occur.

    Passages are cut to random lengths so that short texts are learnt, too."""
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    truth = np.searchsorted(languages, labels)
    share = len(labels) / len(languages) / np.bincount(truth)
    cut = np.where(random.random(len(passages)) < 0.5, WINDOW, random.integers(12, WINDOW, len(passages)))
    windows = np.frombuffer(b"".join(x[:n].ljust(WINDOW, b"\0") for x, n in zip(passages, cut.tolist(), strict=True)),
                            np.uint8).reshape(-1, WINDOW)
    start = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
    net = Network(languages, [start(w, 256, FILTERS) for w in WIDTHS], np.zeros(FILTERS * len(WIDTHS), np.float32),
                  start(FILTERS * len(WIDTHS), len(languages)), np.zeros(len(languages), np.float32))
    weights = [*net.filters, net.offsets, net.output, net.bias]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for some in np.array_split(random.permutation(len(windows)), max(1, len(windows) // 64)):
            x, step = windows[some], step + 1
            hidden, places = net.responses(x)
            error = net.probabilities(hidden)
            error[np.arange(len(some)), truth[some]] -= 1
            error *= (share[truth[some]] / len(some))[:, None].astype(np.float32)
            back = (error @ net.output.T) * (hidden > 0)
            slopes, rows, columns = [], np.arange(len(some))[:, None], np.arange(FILTERS)
            for k, (table, place) in enumerate(zip(net.filters, places, strict=True)):
                part = back[:, k * FILTERS:(k + 1) * FILTERS].ravel()
                slopes.append(np.stack([
                    np.bincount((x[rows, place + i].astype(np.int64) * FILTERS + columns).ravel(), part, 256 * FILTERS)
                    for i in range(len(table))]).reshape(table.shape))
            slopes += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            for w, slope, mean, square in zip(weights, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return net


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          documents: int = TRAINING_DOCUMENTS) -> Network | None:
    """A network trained on at most ``documents`` rows, those whose ids hash lowest, so that
    reruns agree.  Rows without language or letters teach nothing; None if no row is left."""
    order = F.xxhash64(F.col(id_col).cast("string"))
    usable = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    highest = usable.select(order.alias("place")).orderBy("place").limit(documents).agg(F.max("place")).first()[0]
    if highest is None:
        return None
    room = F.greatest(F.char_length(text_col) - WINDOW, F.lit(0)) + 1
    passages = F.array(*(F.substring(F.col(text_col), (F.pmod(F.hash(id_col, F.lit(i)), room) + 1).cast("int"), F.lit(WINDOW))
                         for i in range(PASSAGES)))
    # Null and repeated ids share a hash; the limit holds all the same.
    sample = (usable.filter(order <= highest).select(
        order.alias("place"), F.xxhash64(text_col).alias("next"), F.col(lang_col).alias("lang"), F.array_distinct(passages).alias("passages"))
        .orderBy("place", "next").limit(documents).collect())
    pairs = sorted((text.encode(), row.lang) for row in sample for text in row.passages if LETTER.search(text))
    return fit([x for x, _ in pairs], [x for _, x in pairs]) if pairs else None


def _classify(network: Network | None, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
    names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    known = [i for i, x in enumerate(texts) if LETTER.search(x.decode())] if network else []
    if known:
        found = network.predict([texts[i] for i in known])
        scores[known] = np.clip(found.max(axis=1), 0, 1)
        for i, best in zip(known, found.argmax(axis=1).tolist(), strict=True):
            names[i] = network.languages[best]
    return names, scores


def identify(docs: DataFrame, network: Network | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``lang_pred``, ``score``) of every row, from its whole text alone.

    The language is ``und`` with score 0 for null, for texts without a letter, and where there
    is no network.
    """
    return map_texts(docs, id_col, text_col, "lang_pred string, score double",
                     lambda texts: [pa.array(x) for x in _classify(network, texts)])


def language_of(network: Network | None, text: Column) -> Column:
    """The same prediction as a column (a struct of both), for filters that need no join."""
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = _classify(network, [x or b"" for x in texts.cast(pa.large_binary()).to_pylist()])
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return predict(text)


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; null has none."""
    @F.arrow_udf("boolean")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([LETTER.search(x or "") is not None for x in texts.to_pylist()], pa.bool_())

    return found(text)
