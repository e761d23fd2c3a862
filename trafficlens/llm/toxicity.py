"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Each word enters as a vector of its own, if the training sample has it often enough, and one made of
its byte pairs, which also serves unseen words. The network reads overlapping windows of a text in
both directions, attention weighs the states, and a document scores as its worst window. It is
trained in numpy on a bounded sample of labelled documents; only the worst window of a document,
which decides its score, is corrected in each pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.corpus import documents, text_groups
from trafficlens.llm.hashing import word_hashes

SAMPLE_DOCUMENTS = 3000  # labelled documents used for training, at most
HELD_OUT_FOLDS = 5
WINDOW_WORDS, WINDOW_STEP = 32, 16
STATE, WORD_SIZE, PAIR_SIZE, PAIR_BUCKETS = 8, 2, 4, 2048
LEAST_DOCUMENTS = 4  # a word needs so many sample documents for a vector of its own
SHRINK = 4  # documents of usual toxicity added to each word's own, against chance
PASSES, RATE = 8, 0.02
LANES = 8192


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Windows:
    """Distinct words of some texts, and their overlapping windows as numbers of these words.

    Number 0 is the padding after the end of a text. A text without words has one empty window.
    """

    def __init__(self, texts: list[str | None]):
        words, counts = word_hashes(texts)
        self.words, first, numbers = np.unique(words, return_index=True, return_inverse=True)
        numbers = np.r_[numbers + 1, np.zeros(WINDOW_WORDS, np.int64)]
        n = np.maximum(0, -(-(counts - WINDOW_WORDS) // WINDOW_STEP)) + 1
        self.first_window = np.cumsum(n) - n
        self.owner = np.repeat(np.arange(len(texts)), n)
        inside = (np.arange(len(self.owner)) - self.first_window[self.owner]) * WINDOW_STEP
        at = inside + np.arange(WINDOW_WORDS)[:, None]
        start = (np.cumsum(counts) - counts)[self.owner]
        self.numbers = np.where(at < counts[self.owner], numbers[np.minimum(start + at, len(numbers) - 1)], 0)
        spelled = [w for text in texts for w in (text or "").encode().lower().split()] if len(words) else []
        self.pairs, self.pair_starts = self._byte_pairs([spelled[i] for i in first])

    def only(self, chosen: np.ndarray) -> Windows:
        """The ``chosen`` windows alone, with just their words."""
        part = object.__new__(Windows)
        used, numbers = np.unique(np.r_[0, self.numbers[:, chosen].ravel()], return_inverse=True)
        part.numbers, part.owner, used = numbers[1:].reshape(WINDOW_WORDS, -1), self.owner[chosen], used[1:] - 1
        length = np.diff(self.pair_starts, append=len(self.pairs))[used]
        part.words, part.pair_starts = self.words[used], np.cumsum(length) - length
        part.pairs = self.pairs[np.repeat(self.pair_starts[used] - part.pair_starts, length) + np.arange(length.sum())]
        return part

    @staticmethod
    def _byte_pairs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.int64)
        pairs = (data[:-1] * 31 + data[1:] * 1009) % PAIR_BUCKETS
        return pairs, np.cumsum([0, *(len(w) + 1 for w in words)])[:-1]


class Network:
    """Parameters by name, and the numbers of the words that have vectors of their own."""

    def __init__(self, known: np.ndarray, seed: int = 7):
        r = np.random.default_rng(seed)
        size = WORD_SIZE + PAIR_SIZE
        self.known = known
        self.p = {"word": r.normal(0, 0.1, (len(known) + 1, WORD_SIZE)), "pair": r.normal(0, 0.1, (PAIR_BUCKETS, PAIR_SIZE)),
                  "attend": r.normal(0, 0.3, 2 * STATE), "out": r.normal(0, 0.3, 2 * STATE), "bias": np.array([-1.0])}
        for side in "fb":
            self.p |= {f"in_{side}": r.normal(0, 0.4, (size, 3 * STATE)), f"own_{side}": r.normal(0, 0.3, (STATE, 3 * STATE)),
                       f"shift_{side}": np.zeros(3 * STATE)}
        self.p = {name: value.astype(np.float32) for name, value in self.p.items()}

    def inputs(self, w: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Vectors of the padding and of the windows' distinct words, and their rows in ``word``."""
        place = np.searchsorted(self.known, w.words)
        found = np.r_[self.known, np.zeros(1, np.uint64)][place] == w.words
        rows = np.r_[0, np.where(found & (place < len(self.known)), place + 1, 0)]
        vectors = np.zeros((len(rows), WORD_SIZE + PAIR_SIZE), np.float32)
        vectors[:, :WORD_SIZE] = self.p["word"][rows] * (rows > 0)[:, None]
        if len(w.words):
            sums = np.add.reduceat(self.p["pair"][w.pairs], w.pair_starts, axis=0)
            vectors[1:, WORD_SIZE:] = sums / np.diff(w.pair_starts, append=len(w.pairs))[:, None]
        return vectors, rows

    def run(self, vectors: np.ndarray, numbers: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """Logits of windows (columns of ``numbers``); ``trace`` keeps what the corrections need."""
        steps, lanes = numbers.shape
        states = np.empty((steps, lanes, 2 * STATE), np.float32)
        for side, order in (("f", range(steps)), ("b", range(steps - 1, -1, -1))):
            gates = vectors @ self.p[f"in_{side}"] + self.p[f"shift_{side}"]
            own, h, kept = self.p[f"own_{side}"], np.zeros((lanes, STATE), np.float32), []
            for t in order:
                a, b = gates[numbers[t]], h @ own
                keep, reset = np.split(_sigmoid(a[:, :2 * STATE] + b[:, :2 * STATE]), 2, 1)
                new = np.tanh(a[:, 2 * STATE:] + reset * b[:, 2 * STATE:])
                if trace is not None:
                    kept.append((t, h, keep, reset, new, b[:, 2 * STATE:]))
                h = new + keep * (h - new)
                states[t, :, STATE * (side == "b"):][:, :STATE] = h
            if trace is not None:
                trace[side] = kept
        weight = np.where(numbers > 0, states @ self.p["attend"], -30)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = (weight[:, :, None] * states).sum(0)
        if trace is not None:
            trace |= {"states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["bias"]

    def logits(self, w: Windows) -> np.ndarray:
        vectors = self.inputs(w)[0]
        return np.concatenate([self.run(vectors, w.numbers[:, i:i + LANES]) for i in range(0, len(w.owner), LANES)])

    def gradients(self, w: Windows, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss over windows with these labels, by back-propagation through time."""
        vectors, rows = self.inputs(w)
        numbers, trace = w.numbers, {}
        error = (_sigmoid(self.run(vectors, numbers, trace)) - labels)[:, None] / len(labels)
        states, weight = trace["states"], trace["weight"]
        to_pool = error * self.p["out"]
        lean = (states * to_pool).sum(2)
        lean = weight * (lean - (weight * lean).sum(0))
        to_states = weight[:, :, None] * to_pool + lean[:, :, None] * self.p["attend"]
        g = {"out": (trace["pooled"] * error).sum(0), "bias": error.sum(0), "attend": (lean[:, :, None] * states).sum((0, 1))}
        to_vectors = np.zeros_like(vectors)
        for side in "fb":
            own = self.p[f"own_{side}"]
            to_own, to_gates, back = np.zeros_like(own), np.zeros((len(vectors), 3 * STATE), np.float32), 0
            for t, before, keep, reset, new, recalled in reversed(trace[side]):
                d = to_states[t, :, STATE * (side == "b"):][:, :STATE] + back
                d_new = d * (1 - keep) * (1 - new * new)
                d_keep = d * (before - new) * keep * (1 - keep)
                d_reset = d_new * recalled * reset * (1 - reset)
                inner = np.concatenate([d_keep, d_reset, d_new * reset], 1)
                to_own += before.T @ inner
                back = d * keep + inner @ own.T
                np.add.at(to_gates, numbers[t], np.concatenate([d_keep, d_reset, d_new], 1))
            g |= {f"own_{side}": to_own, f"in_{side}": vectors.T @ to_gates, f"shift_{side}": to_gates.sum(0)}
            to_vectors += to_gates @ self.p[f"in_{side}"].T
        g["word"], g["pair"] = np.zeros_like(self.p["word"]), np.zeros_like(self.p["pair"])
        np.add.at(g["word"], rows, to_vectors[:, :WORD_SIZE] * (rows > 0)[:, None])
        if len(w.words):
            length = np.diff(w.pair_starts, append=len(w.pairs))
            np.add.at(g["pair"], w.pairs, np.repeat(to_vectors[1:, WORD_SIZE:] / length[:, None], length, axis=0))
        return g


def train(texts: list[str | None], labels: np.ndarray, passes: int = PASSES) -> Network:
    """A network fitted to texts with labels 0 and 1.

    A word's own vector says how much more often toxic documents have it than others, and how frequent it is.
    Without texts, every score is that of the bias alone, below one half.
    """
    if not texts:
        net = Network(np.empty(0, np.uint64))
        net.p["out"][:] = 0
        return net
    w = Windows(texts)
    seen = np.stack(np.divmod(np.unique(w.owner * (len(w.words) + 1) + w.numbers), len(w.words) + 1))
    seen = seen[:, seen[1] > 0]
    often = np.bincount(seen[1], minlength=len(w.words) + 1)[1:]
    toxic = np.bincount(seen[1], weights=labels[seen[0]], minlength=len(w.words) + 1)[1:]
    usual = (labels.sum() + 1) / (len(labels) + 2)
    odds = np.log((toxic + SHRINK * usual) / (often - toxic + SHRINK * (1 - usual)) * (1 - usual) / usual)
    own = often >= LEAST_DOCUMENTS
    net = Network(w.words[own])
    net.p["word"][1:] = np.stack([odds, np.log(often) / 4], 1)[own]
    mean, square = ({k: np.zeros_like(v) for k, v in net.p.items()} for _ in range(2))
    turn = 0
    shuffle = np.random.default_rng(11)
    for _ in range(passes):
        scores = net.logits(w)
        order = np.lexsort((-scores, w.owner))
        worst = order[w.first_window]
        documents_order = shuffle.permutation(len(labels))
        for part in np.array_split(documents_order, max(8, len(labels) // 128)):
            turn += 1
            for name, slope in net.gradients(w.only(worst[part]), labels[part]).items():
                if name == "word":
                    continue  # fitted to the sample above; further steps would learn rare words by heart
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.01 * (slope * slope - square[name])
                step = mean[name] / (1 - 0.9**turn) / (np.sqrt(square[name] / (1 - 0.99**turn)) + 1e-6)
                net.p[name] -= (RATE * step).astype(np.float32)
    return net


def held_out(doc_id: Column) -> Column:
    """Documents kept from training, to measure on."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % HELD_OUT_FOLDS == 0


def train_on(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> Network:
    """Train on at most ``most`` labelled documents outside the held-out fold, chosen by a hash of their id."""
    chosen = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select(
        "doc_id", F.col("toxic").cast("float")).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow()
    return train(rows["text"].to_pylist(), rows["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, network: Network) -> DataFrame:
    """doc_id and score, 0 to 1, of each whole text. Texts without words get the score of an empty window."""
    shared = docs.sparkSession.sparkContext.broadcast((network.known, network.p))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = Network.__new__(Network)
        net.known, net.p = shared.value
        for doc_ids, texts in text_groups(batches):
            w = Windows(texts)
            worst = np.maximum.reduceat(net.logits(w), w.first_window)
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(_sigmoid(worst.astype(np.float64)))],
                                             ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all documents, by a network trained on the labelled ones."""
    docs = documents(spark, tables)
    network = train_on(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return score_toxicity(docs, network).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
