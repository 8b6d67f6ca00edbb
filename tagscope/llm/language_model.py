"""Log-likelihood of documents under a gated recurrent language model.

The vocabulary is every word of the training texts, however many there are, so
the output is factored into classes: the network's softmax gives the chance of
the next word's class, and the word's share in its class comes from how often
the corpus uses it. The most frequent words are classes of their own, the
others are grouped by how they begin. A word costs the network the same
whether the corpus has thousands of words or billions.

The network is trained in numpy by backpropagation truncated to short windows.
Every task trains on its own part of the texts from common weights, and the
weights are averaged after each round. All of each text is learned from, in
one of the rounds. For scoring, documents run side by side
through long lanes; the state is carried from window to window, so a document
is scored as a whole, whatever its length.

Counts of frequent words are sent to all workers; those of rare words, which
grow with the corpus, are joined by Spark.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.llm.columns import texts
from tagscope.llm.storage import stored

#: Words with a class of their own (the end of a text is one), beginnings with a class, and units of the hidden state.
OWN, STARTS, UNITS = 64, 63, 24
CLASSES = OWN + STARTS + 1
#: Words whose counts every worker holds.
FREQUENT = 100_000
#: Texts side by side and steps in a window, in training and in scoring.
TRAIN_LANES, TRAIN_STEPS, LANES, STEPS = 128, 16, 512, 32
#: Tokens in a stretch of training text. Long texts are learned from in several, side by side.
STRETCH = 1_000
#: Tokens that are scored together, so that long texts run side by side.
TOGETHER = 2_000_000
#: Rounds of training, over which the training texts are dealt.
ROUNDS = 3
RATE = 0.01
#: Distinct words that a counting task holds.
HELD = 500_000
END = ""
SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
SHAPES = {"x": (CLASSES, 3 * UNITS), "u": (UNITS, 3 * UNITS), "b": (3 * UNITS,), "v": (UNITS, CLASSES), "c": (CLASSES,)}


def words(text: str) -> list[str]:
    """A text's words with A-Z in lower case, and its end."""
    data = text.encode("utf-8", "surrogatepass").lower().translate(SPACES)  # bytes: A-Z and ASCII white space only
    return [*filter(None, data.decode("utf-8", "surrogatepass").split(" ")), END]


@dataclass
class Vocabulary:
    """What every worker knows of the corpus. All of bounded size."""

    places: dict[str, int]  # of the frequent words in what follows
    uses: np.ndarray  # log10 of their uses, as they count for a word's share
    own: np.ndarray  # their classes
    starts: dict[str, int]  # classes of beginnings
    shares: np.ndarray  # log10 of what a class's word counts are divided by
    prior: np.ndarray  # log chance of each class

    def look_up(self, tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(place among the frequent words, or -1; class) of each token."""
        get, starts = self.places.get, self.starts
        places = np.array([get(w, -1) for w in tokens], np.int32)
        classes = self.own[places]
        rare = np.flatnonzero(places < 0)
        classes[rare] = [starts.get(tokens[i][:2], CLASSES - 1) for i in rare.tolist()]
        return places, classes

    def classes(self, tokens: list[str]) -> np.ndarray:
        return self.look_up(tokens)[1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def unpack(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The named weights inside one flat array, as views."""
    out, at = {}, 0
    for name, shape in SHAPES.items():
        size = int(np.prod(shape))
        out[name] = flat[at : at + size].reshape(shape)
        at += size
    return out


def first_weights(prior: np.ndarray) -> np.ndarray:
    """Weights before training: whatever came before, the classes have their overall chances."""
    flat = np.random.default_rng(7).normal(0, 0.1, sum(int(np.prod(s)) for s in SHAPES.values())).astype(np.float32)
    w = unpack(flat)
    w["v"] *= 0.1
    w["c"][:] = prior
    return flat


def run(w: dict[str, np.ndarray], before: np.ndarray, fresh: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """States after each step (steps, lanes, units), and what backpropagation needs. ``fresh`` marks where a text begins."""
    gates = w["x"][before] + w["b"]
    out, kept = np.empty((*before.shape, UNITS), np.float32), []
    for t in range(len(before)):
        state = state * ~fresh[t][:, None]
        s = state @ w["u"]
        zr = _sigmoid(gates[t, :, : 2 * UNITS] + s[:, : 2 * UNITS])
        z, r = zr[:, :UNITS], zr[:, UNITS:]
        n = np.tanh(gates[t, :, 2 * UNITS :] + r * s[:, 2 * UNITS :])
        kept.append((state, z, r, n, s[:, 2 * UNITS :]))
        state = n + z * (state - n)
        out[t] = state
    return out, kept


def gradient(w: dict[str, np.ndarray], before: np.ndarray, now: np.ndarray, fresh: np.ndarray, real: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """(gradient of the mean loss, last state, mean loss) over one window; errors go back to its start and no further."""
    states, kept = run(w, before, fresh, state)
    n = max(1, int(real.sum()))
    error = (states.reshape(-1, UNITS) @ w["v"] + w["c"]).reshape(*now.shape, CLASSES)
    error -= error.max(-1, keepdims=True)
    np.exp(error, out=error)
    error /= error.sum(-1, keepdims=True)
    right = np.take_along_axis(error, now[..., None], 2)
    loss = -float((np.log(np.maximum(right[..., 0], 1e-30)) * real).sum() / n)
    np.put_along_axis(error, now[..., None], right - 1, 2)
    error *= (real / n).astype(error.dtype)[..., None]
    flat = np.zeros(sum(v.size for v in w.values()), np.float32)
    g = unpack(flat)
    g["v"][:] = states.reshape(-1, UNITS).T @ error.reshape(-1, CLASSES)
    g["c"][:] = error.sum((0, 1))
    into, later = np.empty((*before.shape, 3 * UNITS), np.float32), np.zeros_like(state)
    from_output = (error.reshape(-1, CLASSES) @ w["v"].T).reshape(states.shape)
    for t in reversed(range(len(before))):
        old, z, r, new, s = kept[t]
        d = from_output[t] + later
        dn = d * (1 - z) * (1 - new * new)
        dz, dr = d * (old - new) * z * (1 - z), dn * s * r * (1 - r)
        into[t] = np.concatenate((dz, dr, dn), 1)
        back = np.concatenate((dz, dr, dn * r), 1)
        g["u"][:] += old.T @ back
        later = (d * z + back @ w["u"].T) * ~fresh[t][:, None]
    order = np.argsort(before, axis=None, kind="stable")
    used = before.ravel()[order]
    starts = np.flatnonzero(np.diff(used, prepend=-1))
    g["x"][used[starts]] = np.add.reduceat(into.reshape(-1, 3 * UNITS)[order], starts)
    g["b"][:] = into.sum((0, 1))
    return flat, states[-1], loss


class Lanes:
    """Class sequences dealt over lanes of like length, the longest lane first."""

    def __init__(self, parts: list[np.ndarray], n: int) -> None:
        loads, dealt = [(0, k) for k in range(n)], [[] for _ in range(n)]
        for i in np.argsort([-len(p) for p in parts], kind="stable"):
            load, lane = loads[0]
            dealt[lane].append(int(i))
            heapq.heapreplace(loads, (load + len(parts[i]), lane))
        sizes = np.zeros(n, np.int64)
        for load, lane in loads:
            sizes[lane] = load
        order = np.argsort(-sizes, kind="stable")
        inside = [i for lane in order for i in dealt[lane]]
        lengths = np.array([len(parts[i]) for i in inside], np.int64)
        self.loads = sizes[order]
        self._starts = np.cumsum(self.loads) - self.loads
        self._now = np.concatenate([parts[i] for i in inside]) if inside else np.zeros(0, np.int16)
        self._fresh = np.zeros(len(self._now), bool)
        self._fresh[np.cumsum(lengths) - lengths] = True
        self._before = np.where(self._fresh, 0, np.roll(self._now, 1))
        self._which = np.repeat(np.array(inside, np.int64), lengths)

    def window(self, t: int, steps: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(class before, class now, whether a sequence begins, which sequence or -1) of the lanes that last beyond step t."""
        live = int((self.loads > t).sum())
        at = t + np.arange(min(steps, int(self.loads[0]) - t))[:, None]
        real = at < self.loads[:live]
        place = self._starts[:live] + np.minimum(at, self.loads[:live] - 1)
        return self._before[place], self._now[place], self._fresh[place] & real, np.where(real, self._which[place], -1)


def train(flat: np.ndarray, parts: list[np.ndarray]) -> np.ndarray:
    """The weights after one pass over non-empty class sequences, by Adam."""
    flat, mean, square = flat.copy(), np.zeros_like(flat), np.zeros_like(flat)
    dealt = Lanes(parts, TRAIN_LANES)
    state = np.zeros((TRAIN_LANES, UNITS), np.float32)
    for step, t in enumerate(range(0, int(dealt.loads[0]), TRAIN_STEPS), 1):
        before, now, fresh, which = dealt.window(t, TRAIN_STEPS)
        g, state, _ = gradient(unpack(flat), before, now, fresh, which >= 0, state[: now.shape[1]])
        g *= min(1, 1 / max(float(np.sqrt((g * g).sum())), 1e-9))
        mean += 0.1 * (g - mean)
        square += 0.01 * (g * g - square)
        # Near the end few lanes still run. They count for what they are, or the weights would bend to the longest texts.
        rate = RATE * now.shape[1] / TRAIN_LANES
        flat -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return flat


def score_classes(flat: np.ndarray, parts: list[np.ndarray]) -> np.ndarray:
    """The log10 probability of each non-empty class sequence."""
    w, total = unpack(flat), np.zeros(len(parts))
    dealt = Lanes(parts, LANES)
    state = np.zeros((LANES, UNITS), np.float32)
    for t in range(0, int(dealt.loads[0]), STEPS):
        before, now, fresh, which = dealt.window(t, STEPS)
        states, _ = run(w, before, fresh, state[: now.shape[1]])
        state = states[-1]
        logits = (states.reshape(-1, UNITS) @ w["v"] + w["c"]).reshape(*now.shape, CLASSES)
        logits -= logits.max(-1, keepdims=True)
        right = np.take_along_axis(logits, now[..., None], 2)[..., 0]
        chances = right - np.log(np.exp(logits, out=logits).sum(-1))
        total += np.bincount(which[which >= 0], chances[which >= 0], len(parts))
    return total / np.log(10)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    uses: Counter = Counter()

    def rows() -> pd.DataFrame:
        return pd.DataFrame({"word": pd.Series(list(uses), dtype=object), "uses": list(uses.values())})

    for batch in batches:
        for text in batch["text"]:
            uses.update(words(text))
            if len(uses) > HELD:
                yield rows()
                uses.clear()
    yield rows()


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Classes and frequent words from the corpus's counts (word, uses)."""
    frequent = counts.orderBy(F.desc("uses"), "word").limit(FREQUENT).collect()
    own = {r["word"]: i for i, r in enumerate([r for r in frequent if r["word"] != END][: OWN - 1], 1)} | {END: 0}
    start = F.when(F.col("word").isin(list(own)), F.concat(F.lit("="), "word")).otherwise(F.concat(F.lit("^"), F.substring("word", 1, 2)))
    totals = counts.groupBy(start.alias("start")).agg(F.sum("uses").alias("n"), F.count("*").alias("v"))
    top = totals.filter("start like '^%'").orderBy(F.desc("n"), "start").limit(STARTS).collect()
    starts = {r["start"][1:]: OWN + i for i, r in enumerate(top)}
    n, v = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in [*top, *totals.filter("start like '=%'").collect()]:
        k = own[r["start"][1:]] if r["start"][0] == "=" else starts[r["start"][1:]]
        n[k], v[k] = r["n"], r["v"]
    every = counts.agg(F.sum("uses"), F.count("*")).first()
    n[-1], v[-1] = (every[0] or 0) - n.sum(), every[1] - v.sum()
    chances = (n + 0.1 * (v + 1)) / (n + 0.1 * (v + 1)).sum()
    uses = np.log10(np.array([r["uses"] for r in frequent] or [0], float) + 0.1)
    classes = np.array([own[w] if w in own else starts.get(w[:2], CLASSES - 1) for w in (r["word"] for r in frequent)] or [0], np.int16)
    return Vocabulary({r["word"]: i for i, r in enumerate(frequent)}, uses, classes, starts, np.log10(n + 0.1 * (v + 1)), np.log(chances).astype(np.float32))


def learn(training: DataFrame, shared: Broadcast[Vocabulary], weights: np.ndarray, k: int) -> DataFrame:
    """Each task's weights times its tokens, and its tokens, after round ``k``; every text has its turn in one round."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flat, n = weights, 0
        for batch in batches:
            read = [shared.value.classes(words(text)) for text in batch["text"]]
            parts = [t[i : i + STRETCH] for t in read for i in range(0, len(t), STRETCH)]
            if parts:
                flat = train(flat, parts)
                n += sum(map(len, parts))
        if n:
            yield pd.DataFrame({"place": np.arange(len(flat)), "weight": flat.astype(float) * n, "n": float(n)})

    turn = F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == k
    return training.filter(turn).select("text").mapInPandas(work, "place int, weight double, n double")


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row a document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from the documents for which ``held_out`` is false. A
    token is a word or the end of a text; null and empty texts have the end
    alone. Words that no training text has count as a tenth of a use.
    ``base_score`` is the log10 probability by word frequency alone. Without
    any training text, all words are unknown.
    """
    spark = docs.sparkSession
    training = texts(docs.filter(~held_out))
    counts = stored(training.select("text").mapInPandas(_count, "word string, uses bigint").groupBy("word").agg(F.sum("uses").alias("uses")), "word-uses")
    known = vocabulary(counts)
    n_tokens, n_words = (x or 0 for x in counts.agg(F.sum("uses"), F.count("*")).first())
    shared = spark.sparkContext.broadcast(known)  # FREQUENT words at most

    weights = first_weights(known.prior)
    for k in range(ROUNDS):
        learned = learn(training, shared, weights, k).groupBy("place").agg((F.sum("weight") / F.sum("n")).alias("weight"))
        rows = learned.toPandas()  # one number a weight
        if len(rows):
            weights = np.zeros_like(weights)
            weights[rows["place"]] = rows["weight"]

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v = shared.value
        rows: list[pd.DataFrame] = []
        classes: list[np.ndarray] = []

        def scored() -> pd.DataFrame:
            out = pd.concat(rows)
            out["classes"] += score_classes(weights, classes)
            return out

        for batch in batches:
            tokens = [words(t) for t in batch["text"]]
            found, own = zip(*map(v.look_up, tokens), strict=True) if tokens else ((), ())
            rows.append(pd.DataFrame({
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": [len(t) for t in tokens],
                "common": [np.count_nonzero(f >= 0) for f in found],
                "uses": [float(v.uses[f[f >= 0]].sum()) for f in found],
                "classes": [-float(v.shares[c].sum()) for c in own],
                "rare": [[t[i] for i in np.flatnonzero(f < 0).tolist()] for t, f in zip(tokens, found, strict=True)],
            }))
            classes += own
            if sum(map(len, classes)) > TOGETHER:
                yield scored()
                rows, classes = [], []
        if rows:
            yield scored()

    schema = "doc_id bigint, held_out boolean, n_tokens bigint, common bigint, uses double, classes double, rare array<string>"
    rated = stored(texts(docs.withColumn("held_out", held_out), "held_out").mapInPandas(rate, schema), "rated")
    rare = rated.select("doc_id", F.explode("rare").alias("word")).join(counts, "word", "left")
    rare = rare.groupBy("doc_id").agg(F.sum(F.log10(F.coalesce("uses", F.lit(0)) + 0.1)).alias("rare_uses"), F.count("uses").alias("rare_known"))
    uses = F.col("uses") + F.coalesce("rare_uses", F.lit(0.0))
    return rated.drop("rare").join(rare, "doc_id", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(int(n_tokens)).cast("long").alias("train_tokens"),
        (uses - F.col("n_tokens") * float(np.log10(n_tokens + 0.1 * (n_words + 1)))).alias("base_score"),
        (uses + F.col("classes")).alias("score"),
    )
