"""Toxicity scores from weak supervision.

Many weak voters each look for one marker: an insult of a small built-in
lexicon, or a word or word beginning that labelled documents show to be typical
of toxic texts in whatever language they are written. No voter is trusted
outright. A generative label model estimates from the votes how often each
fires on toxic and on clean documents and how far voters merely repeat each
other; the human label is one more voter, good but fallible. A linear classifier is
trained on the resulting posterior labels and scores all documents.

Training looks at a bounded sample of labelled documents; scoring covers every
document in full.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigie.llm.batches import by_bytes

#: Labelled documents used for training, about; more are sampled by a hash of their id.
SAMPLE = 30_000
#: Markers learned from labelled documents.
LEARNED = 256
#: A learned marker occurs at least this many times as often in toxic documents as in clean ones.
LIFT = 10
#: Likelihood ratio a learned marker must reach, so that chance findings among many words stay out.
EVIDENCE = 20
#: Share of human labels taken to be right.
LABEL_ACCURACY = 0.95
#: Weaker correlations between voters are taken for chance.
CORRELATED = 0.2
#: Word beginnings that can be markers, in characters: long enough for the stems of compound words.
BEGINNINGS = range(3, 25)
#: Words whose markers a task remembers before it starts over.
REMEMBERED = 500_000

#: Insults in English, French, German and Spanish.
LEXICON = """
    idiot idiots moron morons imbecile stupid dumb loser losers scum trash garbage pathetic worthless
    disgusting clown clowns jerk bastard bitch asshole fuck fucking shit bullshit retard retarded
    idiote imbécile connard connasse salope crétin abruti merde pourriture
    arschloch wichser schlampe dummkopf vollidiot abschaum missgeburt scheiße
    idiota imbécil estúpido estúpida gilipollas cabrón puta mierda basura
""".split()

_WORD = re.compile(r"[^\W\d_]+")


def markers_of(word: str) -> list[str]:
    """A word closed by ``$`` and its beginnings."""
    return [word + "$", *(word[:n] for n in BEGINNINGS if n <= len(word))]


def words_in(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


class Finder:
    """Finds which of the given markers a text contains; each different word is looked up once."""

    def __init__(self, markers: Iterable[str]):
        self._markers = frozenset(markers)
        self._known: dict[str, list[str]] = {}

    def __call__(self, text: str | None) -> set[str]:
        if len(self._known) > REMEMBERED:
            self._known.clear()
        found: set[str] = set()
        for word in words_in(text):
            own = self._known.get(word)
            if own is None:
                own = self._known[word] = [m for m in markers_of(word) if m in self._markers]
            found.update(own)
        return found


def _labelled(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """(text, toxic) of about ``sample`` labelled documents."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample is bounded, so its ids can be sent to every task.
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(known), "doc_id").select("text", "toxic")


def learn_markers(labelled: DataFrame, most: int = LEARNED) -> list[str]:
    """Markers typical of toxic documents, the best supported first.

    Of beginnings that stand in exactly the same documents only the shortest
    is kept, so that the endings of a few frequent words don't take all places.
    """

    def count(batches):
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                (toxic if label else clean).update({m for word in words_in(text) for m in markers_of(word)})
        names = list(toxic.keys() | clean.keys())
        for at in range(0, len(names), 100_000):
            part = names[at : at + 100_000]
            yield pa.RecordBatch.from_pydict(
                {"marker": part, "toxic": [toxic[m] for m in part], "clean": [clean[m] for m in part]},
                pa.schema({"marker": pa.string(), "toxic": pa.int64(), "clean": pa.int64()}),
            )

    sizes = {bool(r["toxic"]): r["count"] for r in labelled.groupBy((F.col("toxic") > 0).alias("toxic")).count().collect()}
    n_toxic, n_clean = sizes.get(True, 0), sizes.get(False, 0)
    if not n_toxic or not n_clean:
        return []
    share = n_toxic / (n_toxic + n_clean)
    seen = F.col("toxic") + F.col("clean")
    surprise = lambda n, expected: F.when(n > 0, 2 * n * F.log(n / (seen * expected))).otherwise(0.0)
    evidence = surprise(F.col("toxic"), share) + surprise(F.col("clean"), 1 - share)
    rows = (
        labelled.mapInArrow(count, "marker string, toxic long, clean long")
        .groupBy("marker")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") / n_toxic > LIFT * F.col("clean") / n_clean) & (evidence > EVIDENCE))
        .orderBy(F.desc(evidence), "marker")
        .collect()
    )
    # Documents with a marker also have its beginnings, so equal counts mean the same documents.
    counts = {r["marker"]: (r["toxic"], r["clean"]) for r in rows}
    return [m for m, n in counts.items() if counts.get(m[:-1]) != n][:most]


def label_model(votes: np.ndarray, labels: np.ndarray, counts: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Posterior probability of being toxic for each pattern of votes.

    ``votes`` is (patterns, voters) of 0 and 1, ``labels`` the human label of
    each pattern and ``counts`` the documents showing it. A voter's weight is
    divided by its summed correlation, within the classes, with the voters it
    repeats, so that markers which fire together count about once. A marker
    that is absent abstains. The human label always votes, with fixed accuracy.
    """
    human = np.where(labels > 0, 1, -1) * np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY))
    toxic = 1 / (1 + np.exp(-human))
    for _ in range(rounds):
        n1, n0 = counts * toxic, counts * (1 - toxic)
        rate1 = (n1 @ votes + 0.5) / (n1.sum() + 1)
        rate0 = (n0 @ votes + 0.5) / (n0.sum() + 1)
        covariance = sum(((votes - r) * n[:, None]).T @ (votes - r) for n, r in ((n1, rate1), (n0, rate0)))
        spread = np.sqrt(np.diag(covariance)) + 1e-9
        correlation = np.abs(covariance / np.outer(spread, spread))
        repeated = np.where(correlation > CORRELATED, correlation, 0).sum(axis=1).clip(1)
        prior = np.log((n1.sum() + 0.5) / (n0.sum() + 0.5))
        odds = prior + votes @ (np.log(rate1 / rate0) / repeated) + human
        updated = 1 / (1 + np.exp(-odds.clip(-30, 30)))
        if np.abs(updated - toxic).max() < 1e-4:
            break
        toxic = updated
    return toxic


def fit_linear(votes: np.ndarray, target: np.ndarray, counts: np.ndarray, penalty: float = 0.1, rounds: int = 25) -> np.ndarray:
    """Weights, the constant last, of a logistic regression on probabilities."""
    x = np.column_stack([votes, np.ones(len(votes))]).astype(float)
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-(x @ weights).clip(-30, 30)))
        slope = x.T @ (counts * (target - p)) - ridge * weights
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights += step * min(1.0, 5 / np.abs(step).max().clip(1e-9))
        if np.abs(step).max() < 1e-5:
            break
    return weights


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[dict[str, float], float]:
    """Weight of each marker and the constant of the classifier.

    ``labels`` has doc_id and toxic (0 or 1); rows without either are left
    out, and of several labels for one document the highest counts. Without
    usable labels the lexicon alone decides.
    """
    labelled = _labelled(docs, labels, sample)
    markers = [w + "$" for w in LEXICON]
    markers += [m for m in learn_markers(labelled) if m not in markers]
    numbers = {m: n for n, m in enumerate(markers)}

    def vote(batches):
        markers_in = Finder(numbers)
        for batch in batches:
            fired = [sorted(numbers[m] for m in markers_in(t)) for t in batch.column("text").to_pylist()]
            toxic = [int(t > 0) for t in batch.column("toxic").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(fired, pa.list_(pa.int32())), pa.array(toxic, pa.int32())], ["fired", "toxic"])

    patterns = labelled.mapInArrow(vote, "fired array<int>, toxic int").groupBy("fired", "toxic").count().collect()
    # Prior knowledge: an insult alone is probably toxic, a text without any marker is not.
    known = [([n], 1, 5) for n in range(len(LEXICON))] + [([], 0, 5 * len(LEXICON))]
    rows = [(r["fired"], r["toxic"], r["count"]) for r in patterns] + known
    votes = np.zeros((len(rows), len(markers)))
    for row, (fired, _, _) in enumerate(rows):
        votes[row, fired] = 1
    counts = np.array([r[2] for r in rows], float)
    posterior = label_model(votes, np.array([r[1] for r in rows]), counts)
    *weights, constant = fit_linear(votes, posterior, counts).tolist()
    return dict(zip(markers, weights)), constant


def score_toxicity(docs: DataFrame, weights: dict[str, float], constant: float, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is more likely toxic) and ``predicted`` (1 from ``threshold`` on).

    Every row is scored by its whole text alone; NULL and empty texts get the
    score of a text without markers. Columns named ``score`` or ``predicted``
    are replaced, all others are kept.
    """
    docs = docs.drop("score", "predicted")

    def score(batches):
        markers_in = Finder(weights)
        for batch in by_bytes(batches):
            odds = [constant + sum(map(weights.__getitem__, sorted(markers_in(t)))) for t in batch.column("text").to_pylist()]
            scores = 1 / (1 + np.exp(-np.array(odds).clip(-30, 30)))
            yield batch.append_column("score", pa.array(scores)).append_column("predicted", pa.array((scores >= threshold).astype(np.int32)))

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields]).add("score", "double").add("predicted", "integer"))
