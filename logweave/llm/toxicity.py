"""Toxic spans by a linear-chain conditional random field.

The field tags each word of a text as toxic or not, from the word's beginnings
and from its neighbours' tags. Words get their training tags from labelled
documents: a word is tagged toxic where one of its beginnings occurs almost
only in documents labelled toxic. Forward-backward marginals then give each
word's probability, the document's score and the offending offsets.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.tables import held_out, id_type, keep, narrow, read_table, small_side

TOKEN = re.compile(r"\w+")
# Lengths of the word beginnings that are features; the whole word is one as well.
BEGINNINGS = (4, 5, 6, 7, 8)
# Beginnings with tags of their own, at most; those with the most toxic documents come first.
MAX_CUES = 5000
# Labelled documents of each kind that cues are counted in, and that the field's weights are fitted on, at most.
MAX_COUNTED_DOCS = 8000
MAX_FITTED_DOCS = 500
WINDOW = 32
# Words of a worker's text that are tagged at once, and words whose weight it remembers.
BLOCK_WORDS = 400_000
# Words of a long text that are tagged in one chain, and how far a chain reaches into its neighbours.
PART_WORDS = 4_000
MARGIN = 200
# Words up to this probability don't count towards a text's score.
SURELY_CLEAN = 0.01
REMEMBERED = 500_000


def cues(word: str) -> set[str]:
    """The features of a lower-case word: its beginnings, marked as such, and itself."""
    return {word, *(word[:n] + "-" for n in BEGINNINGS if len(word) >= n)}


def _words(text: str | None) -> list[str]:
    return TOKEN.findall((text or "").lower())


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean documents each cue occurs."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            counts[toxic].update({c for w in set(_words(text.as_py())) for c in cues(w)})
        names = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in counts)], ["cue", "clean", "toxic"])


class Field(dict):
    """A two-state linear chain: a weight for each cue, for being toxic at all, and for each pair of tags.

    As a dictionary it gives how far a word speaks for the toxic tag, and remembers words it has seen.
    """

    def __init__(self, weights: dict[str, float], bias: float, links: np.ndarray):
        super().__init__()
        self.weights, self.bias, self.links = weights, bias, links
        self.heads = {c.rstrip("-")[:min(BEGINNINGS)] for c in weights}

    def __reduce__(self):
        return Field, (self.weights, self.bias, self.links)

    def __missing__(self, word: str) -> float:
        found = self.bias
        if word[:min(BEGINNINGS)] in self.heads:
            found += sum(self.weights.get(c, 0.0) for c in cues(word))
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found
        return found

    def emissions(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), float, len(words))


def marginals(emissions: np.ndarray, sizes: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``emissions`` is a matrix of steps by chains, longest chain first, of
    which chain ``i`` fills ``sizes[i]`` steps. Gives each step's probability
    of the toxic tag, and the expected number of each pair of neighbouring tags.
    """
    steps, chains = emissions.shape
    link = np.exp(links)
    weight = np.exp(np.clip(emissions, -30, 30))
    live = [int((sizes > t).sum()) for t in range(steps)]
    ahead, behind = np.zeros((steps, 2, chains)), np.ones((steps, 2, chains))
    for t in range(steps):
        n = live[t]
        if t:
            p = ahead[t - 1, :, :n]
            a, b = p[0] * link[0, 0] + p[1] * link[1, 0], (p[0] * link[0, 1] + p[1] * link[1, 1]) * weight[t, :n]
        else:
            a, b = np.ones(n), weight[0, :n]
        ahead[t, 0, :n], ahead[t, 1, :n] = a / (a + b), b / (a + b)
    pairs = np.zeros((2, 2))
    for t in range(steps - 2, -1, -1):
        n = live[t + 1]
        one, two = behind[t + 1, 0, :n], behind[t + 1, 1, :n] * weight[t + 1, :n]
        a, b = link[0, 0] * one + link[0, 1] * two, link[1, 0] * one + link[1, 1] * two
        behind[t, 0, :n], behind[t, 1, :n] = a / (a + b), b / (a + b)
        p = ahead[t, :, :n]
        joint = np.array([[p[0] * link[0, 0] * one, p[0] * link[0, 1] * two], [p[1] * link[1, 0] * one, p[1] * link[1, 1] * two]])
        pairs += (joint / joint.sum(axis=(0, 1))).sum(axis=2)
    both = ahead * behind
    return both[:, 1] / np.maximum(both.sum(axis=1), 1e-300), pairs


def fit(texts: list[str], tagged: set[str], rounds: int = 40) -> Field:
    """Fit a field to texts in which words with a cue of ``tagged`` are toxic, by gradient steps on its likelihood."""
    names = sorted(tagged)
    place = {c: i for i, c in enumerate(names)}
    words = [w for t in texts for w in _words(t)]
    if not words or not names:
        return Field({}, -10.0, np.zeros((2, 2)))
    marks = [(i, place[c]) for i, w in enumerate(words) for c in cues(w) if c in place]
    at, cue = np.array(marks, np.int64).reshape(-1, 2).T
    # The last window is filled up with steps that teach nothing.
    n, shape = len(words), (-(-len(words) // WINDOW), WINDOW)
    tags = np.zeros(shape[0] * WINDOW)
    tags[at] = 1
    truth, real = tags.reshape(shape).T.astype(int), (np.arange(len(tags)) < n).reshape(shape).T
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[:-1][real[1:]], truth[1:][real[1:]]), 1)
    theta, links, bias, sizes = np.zeros(len(names)), np.zeros((2, 2)), -2.0, real.sum(axis=0)
    # Adaptive steps: each parameter's step shrinks with the gradients it has seen.
    square = np.full(len(names) + 5, 1e-8)
    for _ in range(rounds):
        emission = np.full(len(tags), bias)
        np.add.at(emission, at, theta[cue])
        found, pairs = marginals(emission.reshape(shape).T, sizes, links)
        error = np.where(real, truth - found, 0).T.ravel()
        slope = np.concatenate([np.bincount(cue, error[at], len(names)) - 0.01 * theta, [error.sum()],
                                (seen - pairs).ravel() - 0.01 * links.ravel()])
        square += slope ** 2
        step = slope / np.sqrt(square)
        theta, bias, links = theta + step[:len(names)], bias + step[len(names)], links + step[len(names) + 1:].reshape(2, 2) * 0.2
    return Field(dict(zip(names, theta.tolist())), float(bias), links)


def toxic_chances(chains: list[np.ndarray], links: np.ndarray) -> list[np.ndarray]:
    """The probability of the toxic tag for each word of each chain.

    Long chains are cut into parts that are worked on side by side. Each part
    reaches ``MARGIN`` words into its neighbours, beyond which a word's
    influence is too small to show.
    """
    found = [np.zeros(len(c)) for c in chains]
    parts = [(i, at, max(at - MARGIN, 0), min(at + PART_WORDS + MARGIN, len(c)))
             for i, c in enumerate(chains) for at in range(0, len(c), PART_WORDS)]
    parts.sort(key=lambda part: part[2] - part[3])
    while parts:
        longest = parts[0][3] - parts[0][2]
        now, parts = parts[:max(1, BLOCK_WORDS // longest)], parts[max(1, BLOCK_WORDS // longest):]
        block = np.zeros((longest, len(now)))
        for column, (i, _, low, high) in enumerate(now):
            block[:high - low, column] = chains[i][low:high]
        chances, _ = marginals(block, np.array([high - low for _, _, low, high in now]), links)
        for column, (i, at, low, _) in enumerate(now):
            own = found[i][at:at + PART_WORDS]
            own[:] = chances[at - low:at - low + len(own), column]
    return found


def _tag(texts: list[str | None], field: Field) -> Iterator[tuple[float, list[int]]]:
    """Each text's score and the numbers of its toxic words, in order."""
    for p in toxic_chances([field.emissions(_words(t)) for t in texts], field.links):
        # One toxic word is enough, and further ones make it surer; the many words that are surely clean add nothing.
        yield 1.0 - float(np.prod(1.0 - p[p > SURELY_CLEAN])), np.flatnonzero(p >= 0.5).tolist()


def _score(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    field = shared.value
    for batch in batches:
        texts = batch.column(1).to_pylist()
        scores, spans = [], []
        for text, (score, toxic) in zip(texts, _tag(texts, field)):
            places = [m.span() for m in TOKEN.finditer(text.lower())] if toxic else []
            scores.append(score)
            spans.append([{"start": places[i][0], "end": places[i][1]} for i in toxic])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(spans, kind)], ["id", "score", "spans"])


def toxic_cues(taught: DataFrame, toxic: int, clean: int) -> set[str]:
    """Cues that occur almost only in toxic texts of ``(text, toxic)`` rows, given the number of texts of each kind.

    A cue must occur in so many toxic texts that chance would bring less than
    one such cue in a hundred draws of all cues.
    """
    counts = keep(taught.mapInArrow(_count_cues, "cue string, clean long, toxic long").groupBy("cue")
                  .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic >= 3"))
    least = np.log(100 * max(counts.count(), 1)) / np.log((toxic + clean + 1) / toxic)
    telling = counts.where((F.col("toxic") >= F.lit(float(least))) & (F.col("toxic") * clean >= 50 * toxic * F.col("clean")))
    return {r.cue for r in telling.orderBy(F.desc("toxic"), "cue").limit(MAX_CUES).select("cue").collect()}


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "toxic") -> DataFrame:
    """``(id, score, spans)`` for every row: the probability that a text is toxic, and its toxic words' offsets.

    ``labels`` has the documents to learn from, with ``id_col`` and a 0/1
    ``label_col``; rows with a null in either teach nothing. Of each kind, at
    most ``MAX_COUNTED_DOCS`` are used, picked by a hash of their ids, and the model
    knows at most ``MAX_CUES`` toxic words or beginnings of words, the most
    frequent ones. Words of a probability up to ``SURELY_CLEAN`` leave the score
    as it is, since a long text would else add them up to a high one. Null and
    empty texts score 0, as do all texts if no label is toxic. Repeated rows
    each get a row; an empty table gives no rows.
    """
    texts = narrow(docs, id_col, text_col)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropna().distinct()

    def some(kind: int) -> DataFrame:
        return known.where(F.col("toxic") == kind).withColumn("turn", F.xxhash64("id")).orderBy("turn", "id").limit(MAX_COUNTED_DOCS)

    chosen = keep(some(0).union(some(1)))
    sizes = {r.toxic: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    field = Field({}, -10.0, np.zeros((2, 2)))
    if sizes.get(1):
        taught = keep(texts.join(small_side(chosen), "id").select("text", "toxic", "turn"))
        tagged = toxic_cues(taught.select("text", "toxic"), sizes[1], sizes.get(0, 0))
        fitted = [taught.where(F.col("toxic") == kind).orderBy("turn").limit(MAX_FITTED_DOCS) for kind in (0, 1)]
        field = fit([r.text for r in fitted[0].union(fitted[1]).select("text").toLocalIterator()], tagged)
    shared = docs.sparkSession.sparkContext.broadcast(field)
    return texts.mapInArrow(partial(_score, shared=shared),
                            f"id {id_type(docs, id_col)}, score double, spans array<struct<start:int,end:int>>")


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones; the rest is held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id"))
    return toxicity(read_table(spark, tables_dir, "documents"), labels).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")
