"""A small gated recurrent language model and the log-probabilities it gives to whole texts.

A word's probability is that of its class, given all words before it in the text, times
that of the word within its class. Frequent words have classes of equal size, in which the
state decides as well. All other words share classes by their form, in which their counts
in the corpus decide. So the model covers every word without growing with the vocabulary.

Replicas learn from different texts at once, by truncated backpropagation through time:
gradients stop at the edge of a window, the state is carried on into the next one. After
each round the replicas' weights are averaged and sent out again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.llm.arrays import LOWER_CASE, NOT_SPACE, Texts, mix, split_words, text_slices
from earshot.llm.tallies import find, most_frequent
from earshot.session import new_workspace

#: Words with a weight vector of their own, and how many of them make a class.
VOCABULARY, CLASS_SIZE = 4096, 64
HIDDEN = 16
#: Texts are read side by side in this many lanes; gradients reach this many words back.
LANES, WINDOW = 128, 16
#: The network learns from every text, and from so many tokens at least, if need be by reading
#: texts again. Each round takes its part of them.
LEAST_TOKENS, ROUNDS = 1_000_000, 2
#: The end of a text counts as a word.
END = np.uint64(0x5DEECE66D1234567)
#: Other words by their form: their last two bytes, dealt to so many classes.
FORMS = 64
SLICE = 4 << 20
#: Rows of scores that are handled at once, and weights that travel together.
ROWS, PIECE = 2048, 16384


def text_tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words (A-Z lower-cased) and the end of each text, their forms, and where
    each text's tokens begin (one entry more)."""
    words = split_words(texts, NOT_SPACE, LOWER_CASE)
    last = LOWER_CASE[texts.data[words.ends - 1]].astype(np.uint64)
    second = LOWER_CASE[texts.data[np.maximum(words.ends - 2, words.starts)]].astype(np.uint64)
    form = (mix((second << np.uint64(8)) | last) % np.uint64(FORMS)).astype(np.int64)
    bounds = words.bounds + np.arange(len(words.bounds))
    hashes = np.full(bounds[-1], END)
    forms = np.zeros(bounds[-1], np.int64)
    place = np.arange(len(form)) + words.texts()
    hashes[place], forms[place] = words.hashes, form
    return hashes, forms, bounds


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _softmax(x: np.ndarray, targets: np.ndarray, keep: bool) -> np.ndarray:
    """Logarithms of the targets' probabilities, given rows of scores. With ``keep``, the
    scores turn into probabilities; otherwise they are used up."""
    picked, highest = x[np.arange(len(x)), targets], x.max(axis=1)
    x -= highest[:, None]
    np.exp(x, out=x)
    total = x.sum(axis=1)
    if keep:
        x /= total[:, None]
    return picked - highest - np.log(total)


class Network:
    """Weights by name. ``read`` holds what each input adds to the three gates: a row for
    each frequent word, for each form, and for the start of a text."""

    def __init__(self, words: int, weights: dict[str, np.ndarray] | None = None, seed: int = 5):
        self.classes = -(-words // CLASS_SIZE)
        self.words = self.classes * CLASS_SIZE
        rng = np.random.default_rng(seed)
        shapes = {"read": (self.words + FORMS + 1, 3 * HIDDEN), "keep": (HIDDEN, 3 * HIDDEN),
                  "class": (HIDDEN, self.classes + FORMS), "class_bias": (self.classes + FORMS,),
                  "word": (self.classes, HIDDEN, CLASS_SIZE), "word_bias": (self.classes, CLASS_SIZE)}
        self.weights = weights or {name: rng.normal(0, 0.0 if name.endswith("bias") else 0.1, shape).astype(np.float32)
                                   for name, shape in shapes.items()}

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def load(self, flat: np.ndarray) -> None:
        at = 0
        for name, w in self.weights.items():
            self.weights[name] = flat[at:at + w.size].reshape(w.shape).astype(np.float32)
            at += w.size

    def run(self, inputs: np.ndarray, fresh: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each step of a window (steps by lanes), and what gradients need."""
        read, keep = self.weights["read"][inputs], self.weights["keep"]
        states, steps = np.empty((*inputs.shape, HIDDEN), np.float32), []
        for t in range(len(inputs)):
            state = state * ~fresh[t][:, None]
            carried = state @ keep
            gates = _sigmoid(read[t, :, :2 * HIDDEN] + carried[:, :2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(read[t, :, 2 * HIDDEN:] + reset * carried[:, 2 * HIDDEN:])
            steps.append((state, update, reset, new, carried[:, 2 * HIDDEN:]))
            state = new + update * (state - new)
            states[t] = state
        return states, steps

    def log_probabilities(self, states: np.ndarray, targets: np.ndarray, gradients: dict | None = None
                          ) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural logarithms of each target's class and word probability, without the part
        that counts decide. With ``gradients``, adds to those, and returns those of states."""
        w = self.weights
        group = np.where(targets < self.words, targets // CLASS_SIZE, targets - self.words + self.classes).astype(np.int16)
        found, back = np.empty(len(targets)), None
        if gradients is not None:
            back = np.empty_like(states)
            gradients |= {name: np.zeros_like(w[name]) for name in ("class", "class_bias", "word", "word_bias")}
        for low in range(0, len(targets), ROWS):
            at = slice(low, low + ROWS)
            scores = states[at] @ w["class"]
            scores += w["class_bias"]
            found[at] = _softmax(scores, group[at], gradients is not None)
            if gradients is not None:
                scores[np.arange(len(scores)), group[at]] -= 1
                gradients["class"] += states[at].T @ scores
                gradients["class_bias"] += scores.sum(axis=0)
                back[at] = scores @ w["class"].T
        order = np.argsort(group, kind="stable")
        edges = np.searchsorted(group[order], np.arange(self.classes + 1))
        for c in np.flatnonzero(np.diff(edges)):
            at = order[edges[c]:edges[c + 1]]
            mine, word = states[at], targets[at] - c * CLASS_SIZE
            scores = mine @ w["word"][c]
            scores += w["word_bias"][c]
            found[at] += _softmax(scores, word, gradients is not None)
            if gradients is not None:
                scores[np.arange(len(at)), word] -= 1
                gradients["word"][c], gradients["word_bias"][c] = mine.T @ scores, scores.sum(axis=0)
                back[at] += scores @ w["word"][c].T
        return found, back

    def backward(self, inputs: np.ndarray, fresh: np.ndarray, steps: list, back: np.ndarray, gradients: dict) -> None:
        """Gradients of the recurrent weights, back to the start of the window."""
        keep, above = self.weights["keep"], np.zeros_like(back[0])
        into, carried_by = np.empty((*inputs.shape, 3 * HIDDEN), np.float32), np.zeros_like(keep)
        for t in range(len(inputs) - 1, -1, -1):
            state, update, reset, new, carried = steps[t]
            above = above + back[t]
            candidate = above * (1 - update) * (1 - new * new)
            gate = above * (state - new) * update * (1 - update)
            let = candidate * carried * reset * (1 - reset)
            into[t] = np.concatenate([gate, let, candidate], axis=1)
            through = np.concatenate([gate, let, candidate * reset], axis=1)
            carried_by += state.T @ through
            above = (above * update + through @ keep.T) * ~fresh[t][:, None]
        gradients["keep"] = carried_by
        flat, order = inputs.ravel(), np.argsort(inputs, axis=None, kind="stable")
        firsts = np.flatnonzero(np.diff(flat[order], prepend=-1))
        gradients["read"] = (flat[order][firsts], np.add.reduceat(into.reshape(-1, 3 * HIDDEN)[order], firsts))


def in_lanes(tokens: np.ndarray, bounds: np.ndarray, start: int, lanes: int, window: int) -> Iterator[tuple]:
    """Texts one after another in lanes of about equal length, window by window.

    Yields each step's input, its target's place in ``tokens`` (-1: none) and whether a text
    begins. The longest lanes come first, and later windows leave out those that have ended.
    """
    sizes = np.diff(bounds)
    lanes = min(lanes, len(sizes))
    order = np.argsort(-sizes, kind="stable")
    lane, first, fill = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64), np.zeros(lanes, np.int64)
    for low in range(0, len(order), lanes):  # longest texts to the emptiest lanes
        some = order[low:low + lanes]
        to = np.argsort(fill, kind="stable")[:len(some)]
        lane[some], first[some] = to, fill[to]
        fill[to] += sizes[some]
    longest = np.argsort(-fill, kind="stable")
    rank = np.empty(lanes, np.int64)
    rank[longest] = np.arange(lanes)
    lane, fill = rank[lane], fill[longest]
    # All lanes back to back, each holding its texts in order.
    before = np.cumsum(fill) - fill
    text = np.repeat(np.arange(len(sizes)), sizes)
    stored = np.empty(len(tokens), np.int64)
    stored[before[lane[text]] + first[text] + np.arange(len(tokens)) - bounds[text]] = np.arange(len(tokens))
    begins = np.zeros(len(tokens) + 1, bool)
    begins[bounds[:-1]] = True
    previous = np.concatenate([[start], tokens[:-1]])
    previous[bounds[:-1]] = start
    for low in range(0, int(fill[0]), window):
        active = int(np.searchsorted(-fill, -low, side="left"))
        step = low + np.arange(min(window, int(fill[0]) - low))[:, None]
        real = step < fill[:active]
        places = np.where(real, stored[np.where(real, before[:active] + step, 0)], -1)
        yield np.where(real, previous[places], start), places, begins[places] & real


@dataclass
class Vocabulary:
    """Frequent words, sorted by hash, with their number in the network and their count, and
    the totals that smooth all others by their form."""

    hashes: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    words: int
    tokens: int
    distinct: int
    form_tokens: np.ndarray
    form_distinct: np.ndarray

    def network_ids(self, hashes: np.ndarray, forms: np.ndarray, network: Network) -> tuple[np.ndarray, ...]:
        """Each token's number in the network, whether it is known here, and its count."""
        known, at = find(self.hashes, hashes)
        numbers = np.where(known, self.numbers[at], -1) if len(self.hashes) else np.full(len(hashes), -1)
        counts = np.where(known, self.counts[at], 0) if len(self.hashes) else np.zeros(len(hashes), np.int64)
        return np.where(numbers >= 0, numbers, network.words + forms), known, counts


def untrained(known: Vocabulary) -> Network:
    """A network that knows how frequent words and classes are, but no more."""
    network = Network(known.words)
    counts, own = np.zeros(network.words), known.numbers >= 0
    counts[known.numbers[own]] = known.counts[own]
    by_class = counts.reshape(-1, CLASS_SIZE)
    network.weights["word_bias"] = np.log(by_class + 1e-3).astype(np.float32)
    others = known.form_tokens + known.form_distinct + 1
    network.weights["class_bias"] = np.log(np.concatenate([by_class.sum(axis=1), others])).astype(np.float32)
    return network


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (its hash), ``form`` and ``n`` of every different token of the column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"], SLICE):
                hashes, forms, _ = text_tokens(texts)
                words, first, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(forms[first]), pa.array(n)],
                                                 ["word", "form", "n"])
    return (texts.mapInArrow(count, "word long, form long, n long").groupBy("word")
            .agg(F.max("form").alias("form"), F.sum("n").alias("n")))


def gather_vocabulary(counts: DataFrame) -> Vocabulary:
    """What scoring needs of all counts: the totals, and the most frequent words."""
    totals = {row["form"]: (row["n"], row["words"]) for row in counts.groupBy("form").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()}
    top = most_frequent(counts, "n")
    order = np.lexsort((top["word"], -top["n"]))
    numbers = np.full(len(order), -1, np.int64)
    numbers[order[:VOCABULARY]] = np.arange(min(VOCABULARY, len(order)))
    own = numbers >= 0
    tokens, distinct = (np.array([totals.get(f, (0, 0))[i] for f in range(FORMS)], np.int64) for i in (0, 1))
    hashes = top["word"].view(np.uint64)
    by_hash = np.argsort(hashes)
    return Vocabulary(
        hashes[by_hash], numbers[by_hash], top["n"][by_hash], int(own.sum()), int(tokens.sum()), int(distinct.sum()),
        tokens - np.bincount(top["form"][own], top["n"][own], FORMS).astype(np.int64),
        distinct - np.bincount(top["form"][own], minlength=FORMS))


class Learner:
    """Trains one replica with Adagrad, window by window."""

    def __init__(self, network: Network, rate: float = 0.1):
        self.network, self.rate = network, rate
        self.squares = {name: np.full(w.shape, 1e-6, np.float32) for name, w in network.weights.items()}

    def _move(self, name: str, gradient, at=slice(None)) -> None:
        self.squares[name][at] += gradient * gradient
        self.network.weights[name][at] -= self.rate * gradient / np.sqrt(self.squares[name][at])

    def learn(self, ids: np.ndarray, bounds: np.ndarray) -> None:
        network = self.network
        state = np.zeros((LANES, HIDDEN), np.float32)
        for inputs, places, fresh in in_lanes(ids, bounds, network.words + FORMS, LANES, WINDOW):
            states, steps = network.run(inputs, fresh, state[:inputs.shape[1]])
            state, real = states[-1], places >= 0
            gradients: dict = {}
            _, off = network.log_probabilities(states[real], ids[places[real]], gradients)
            back = np.zeros_like(states)
            back[real] = off
            network.backward(inputs, fresh, steps, back, gradients)
            scale = np.float32(1 / max(real.sum(), 1))
            rows, read = gradients.pop("read")
            self._move("read", read * scale, rows)
            for name, gradient in gradients.items():
                self._move(name, gradient * scale)


def train_round(texts: DataFrame, vocabulary, weights: np.ndarray | None, passes: int = 1) -> np.ndarray | None:
    """Train a replica in each task, all from the same weights, and average them by the
    number of tokens they learned from. Weights travel in pieces, each averaged apart."""
    start = texts.sparkSession.sparkContext.broadcast(weights)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Vocabulary = vocabulary.value
        network, seen = untrained(known), 0
        if start.value is not None:
            network.load(start.value)
        learner = Learner(network)
        for batch in batches:
            for some in text_slices(batch["text"], SLICE):
                hashes, forms, bounds = text_tokens(some)
                for _ in range(passes):
                    learner.learn(known.network_ids(hashes, forms, network)[0], bounds)
                seen += len(hashes)
        if seen:
            flat = network.flat()
            pieces = [flat[i:i + PIECE] for i in range(0, len(flat), PIECE)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(pieces))), pa.array(np.full(len(pieces), float(seen))),
                 pa.array([p.tobytes() for p in pieces], pa.binary()), pa.array(np.full(len(pieces), seen % 64))],
                ["piece", "weight", "values", "part"])

    def average(rows: pa.Table) -> pa.Table:
        weight = rows["weight"].to_numpy()
        values = sum(np.frombuffer(v, np.float32) * (w / weight.sum()) for v, w in zip(rows["values"].to_pylist(), weight))
        return pa.table({"piece": rows["piece"][:1], "weight": [weight.sum()],
                         "values": pa.array([values.astype(np.float32).tobytes()], pa.binary()), "part": rows["part"][:1]})

    schema = "piece long, weight double, values binary, part long"
    made = texts.mapInArrow(train, schema)
    for keys in (("piece", "part"), ("piece",)):  # in two steps, so that no task holds all replicas
        made = made.groupBy(*keys).applyInArrow(average, schema)
    pieces = made.select("piece", "values").orderBy("piece").collect()
    return np.concatenate([np.frombuffer(p["values"], np.float32) for p in pieces]) if pieces else weights


def train(texts: DataFrame, vocabulary) -> np.ndarray | None:
    """The network's weights after all rounds; None if there is no text.

    The rounds share the texts out by hash, so that together they read all.
    """
    tokens = vocabulary.value.tokens
    if not tokens:
        return None
    share = max(1.0, LEAST_TOKENS / tokens) / ROUNDS
    chance, weights = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20), None
    for number in range(ROUNDS):
        mine = F.pmod(chance - number * share % 1, F.lit(1.0)) < share
        weights = train_round(texts.where(mine), vocabulary, weights, max(1, round(share)))
    return weights


def score_texts(docs: DataFrame, learn_from: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log-probabilities (base 10) of whole texts under a model learned from ``learn_from``.

    Tokens are the words between white space, A-Z in lower case, and one end. Returns for
    each row its id, ``n_tokens``, ``n_known`` (tokens that occur in ``learn_from``),
    ``train_tokens`` (all tokens there), ``base_score`` (by counts alone, with one added to
    each) and ``score`` (by the network). Null and empty texts are just an end. If there is
    nothing to learn from, the base score is 0. Ids may be missing or repeat.

    The counts and the network both learn from all of ``learn_from``.
    """
    spark = docs.sparkSession
    path = new_workspace(spark, "language-model")
    lesson = learn_from.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    count_words(lesson).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    known = gather_vocabulary(counts)
    vocabulary = spark.sparkContext.broadcast(known)

    weights = train(lesson, vocabulary)
    scored = _score(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), vocabulary, weights, f"{path}/scored")

    # Words too rare to be sent to every task: their counts are joined.
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times"))
    rare = (rare.join(counts, "word").groupBy("row")
            .agg(F.sum("times").alias("n"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("log")))
    extra = F.coalesce("log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("n", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"), (F.col("base_score") + extra).alias("base_score"),
        (F.col("score") + extra).alias("score"))


def _score(docs: DataFrame, vocabulary, weights: np.ndarray | None, path: str) -> DataFrame:
    """Everything but the counts of rare words, which are listed."""
    spark = docs.sparkSession
    final = spark.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Vocabulary = vocabulary.value
        network = untrained(known)
        if final.value is not None:
            network.load(final.value)
        smooth = np.log10(known.form_tokens + known.form_distinct + 1.0)
        for batch in batches:
            for texts in text_slices(batch["text"], SLICE):
                hashes, forms, bounds = text_tokens(texts)
                ids, found, n = known.network_ids(hashes, forms, network)
                logs = whole_text_logs(network, ids, bounds) / np.log(10)
                by_count = np.log10(n + 1.0)
                counted = ids >= network.words
                logs[counted] += by_count[counted] - smooth[forms[counted]]
                rare = np.concatenate([[0], np.cumsum(~found)])[bounds].astype(np.int32)
                base = by_count - np.log10(known.tokens + known.distinct + 1.0)
                sums = [np.add.reduceat(v, bounds[:-1]) for v in (found.astype(np.int64), base, logs)]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(texts.first, len(texts)), pa.array(np.diff(bounds)), *map(pa.array, sums),
                     pa.ListArray.from_arrays(pa.array(rare), pa.array(hashes[~found].view(np.int64)))],
                    ["id", "n_tokens", "n_known", "base_score", "score", "rare"])

    schema = (T.StructType([T.StructField("id", docs.schema["id"].dataType)]).add("n_tokens", "long").add("n_known", "long")
              .add("base_score", "double").add("score", "double").add("rare", T.ArrayType(T.LongType())))
    docs.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def whole_text_logs(network: Network, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The network's natural logarithm for each token; the state runs through whole texts."""
    lanes = 4 * LANES
    state, logs = np.zeros((lanes, HIDDEN), np.float32), np.zeros(len(ids))
    for inputs, places, fresh in in_lanes(ids, bounds, network.words + FORMS, lanes, 4 * WINDOW):
        states, _ = network.run(inputs, fresh, state[:inputs.shape[1]])
        state, real = states[-1], places >= 0
        at = places[real]
        logs[at] = network.log_probabilities(states[real], ids[at])[0]
    return logs
