"""Toxic documents, found by a weighted grammar of clauses.

A word has a class: insult, threat, target, negation, reporting verb or none.  Small
finite-state transducers rewrite the classes of a clause from left to right: a negation
softens the insult or threat that follows, a reporting verb marks the rest of its clause as
someone else's words, a target nearby sharpens an insult, and a threat counts only once a
target follows.  They are composed into one transition table, whose outputs have weights.
A clause scores its heaviest match, and a document what its clauses add up to.

The insults are word stems learned from labelled documents, besides a few that are given.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.samples import labelled_sample

PLAIN, TARGET, NEGATION, REPORT, THREAT, INSULT = range(6)
#: Given words of each class, in English, German, French and Spanish.
WORDS = {
    TARGET: "you your yourself u ur du dich dein ihr euch tu toi vous votre tú te ti vosotros usted",
    NEGATION: "not no never isn't aren't wasn't don't nicht kein keine nie jamais aucun nunca jamás",
    REPORT: "said says say told wrote writes called calls claimed claims quoted sagte sagt schrieb dit écrit dijo dice",
    THREAT: "kill hurt destroy stab shoot strangle töten umbringen tuer frapper matar golpear",
    INSULT: "idiot moron stupid imbecile bastard scum arschloch dummkopf connard crétin imbécil estúpido",
}
#: How many words a negation, a target or a threat reaches.
REACH = 3
#: Stems are this long; a word takes the weight of the longest stem that it begins with.
STEM_LENGTHS = range(4, 13)
MOST_STEMS = 5000
REMEMBERED = 500_000
_EDGES = " \t.,;:!?\"'()[]{}<>|#*$%&-_=+~`/\\"


def _reach(trigger: int, apply):
    """A transducer that lets ``trigger`` act on the next REACH words: its state is how many are left."""
    def step(state: int, word: tuple) -> tuple[int, tuple]:
        out = apply(word) if state else word
        return (REACH if word[0] == trigger else max(state - 1, 0)), out
    return step


def _tag(name: str):
    return lambda word: (*word, name) if word[0] in (THREAT, INSULT) else word


def _after_report(state: int, word: tuple) -> tuple[int, tuple]:
    return int(state or word[0] == REPORT), _tag("reported")(word) if state else word


#: A word is its class and the tags it has so far; each transducer reads what the one before wrote.
TRANSDUCERS = (
    _reach(NEGATION, _tag("negated")),
    _after_report,
    _reach(TARGET, _tag("aimed")),
    _reach(THREAT, lambda word: (*word, "threatened") if word[0] == TARGET else word),
)
FACTORS = {"negated": 0.5, "reported": 0.7, "aimed": 1.5, "threatened": 1.0}


def compose(transducers=TRANSDUCERS) -> tuple[np.ndarray, np.ndarray]:
    """The next state and the weight by (state, class) of all transducers run as one."""
    states, rows, queue = {(0,) * len(transducers): 0}, [], [(0,) * len(transducers)]
    for state in queue:
        row = []
        for kind in range(6):
            word, after = (kind,), []
            for step, own in zip(transducers, state):
                own, word = step(own, word)
                after.append(own)
            if tuple(after) not in states:
                states[tuple(after)] = len(states)
                queue.append(tuple(after))
            counts = kind == INSULT or "threatened" in word
            row.append((states[tuple(after)], math.prod(FACTORS[t] for t in word[1:]) if counts else 0.0))
        rows.append(row)
    table = np.array(rows)
    return table[:, :, 0].astype(int), table[:, :, 1]


@dataclass
class ToxicityModel:
    """Weights of insult stems, and how a document's clause scores turn into a probability."""

    stems: dict[str, float]
    coefficients: tuple[float, ...] = (-3.0, 4.0, 0.0)
    _known: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        following, weights = compose()
        self._next, self._weight = following.tolist(), weights.tolist()
        self._given = {w: k for k, words in WORDS.items() for w in words.split()}

    def __getstate__(self):
        return self.__dict__ | {"_known": {}}

    def _word(self, piece: str) -> tuple[int, float, bool] | None:
        """Class, weight and whether a clause ends here; None for a plain word within a clause."""
        word = piece.strip(_EDGES).lower()
        kind, weight = self._given.get(word, PLAIN), 1.0
        if kind == PLAIN:
            for n in reversed(STEM_LENGTHS):
                if len(word) >= n and word[:n] in self.stems:
                    kind, weight = INSULT, self.stems[word[:n]]
                    break
        ends = not piece.isalnum() and any(c in ".;!?:" for c in piece[-3:])
        return (kind, weight, ends) if kind or ends else None

    def features(self, text: str | None) -> tuple[float, float, float]:
        """1, the logarithm of the summed clause scores, and that sum per hundred words."""
        pieces = (text or "").replace("\n", " . ").split()
        known = self._known
        if len(known) > REMEMBERED:
            known.clear()
        for p in set(pieces).difference(known):
            known[p] = self._word(p)
        total = state = best = 0
        quiet = 0  # plain words since the last special one; more than REACH change nothing
        for word in map(known.__getitem__, pieces):
            if word is None:
                quiet += 1
                continue
            for _ in range(min(quiet, REACH)):
                state = self._next[state][PLAIN]
            kind, weight, ends = word
            best = max(best, weight * self._weight[state][kind])
            state, quiet = self._next[state][kind], 0
            if ends:
                total, state, best = total + best, 0, 0
        total += best
        return 1.0, math.log1p(total), 100 * total / (len(pieces) + 20)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ np.array(self.coefficients), -30, 30)))


def learn_stems(sample: DataFrame) -> dict[str, float]:
    """Beginnings of words that toxic documents of ``sample`` (text, label) use far more often.

    A stem must stand out beyond what the number of stems tried explains, and its weight is
    the share of toxic uses if both labels were equally common.  At most MOST_STEMS are kept.
    """
    words = (sample.select("label", F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(r"\p{L}{%d,}" % STEM_LENGTHS[0]), F.lit(0)))).alias("word"))
        .groupBy("word").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n")))
    sizes = sample.agg(F.sum("label"), F.count(F.lit(1))).first()
    if not sizes[0] or sizes[0] == sizes[1]:
        return {}
    share = sizes[0] / sizes[1]
    lengths = F.sequence(F.lit(STEM_LENGTHS[0]), F.least(F.length("word"), F.lit(STEM_LENGTHS[-1])))
    stems = (words.select("toxic", "n", F.explode(F.transform(lengths, lambda k: F.substring("word", F.lit(1), k))).alias("stem"))
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")))
    part = F.col("toxic") / F.col("n")
    surprise = (F.col("toxic") * F.log(part / share)
                + F.when(part < 1, (F.col("n") - F.col("toxic")) * F.log((1 - part) / (1 - share))).otherwise(0.0))
    odds = (F.col("toxic") + 0.0) / share
    weight = odds / (odds + (F.col("n") - F.col("toxic") + 0.5) / (1 - share))
    found = (stems.where((F.col("toxic") >= 4) & (surprise > math.log(sizes[1]) + 4) & (weight > 0.9))
             .select("stem", weight.alias("weight"), surprise.alias("surprise"))
             .orderBy(F.desc("surprise"), "stem").limit(MOST_STEMS).collect())
    chosen: dict[str, float] = {}
    for stem, weight, _ in sorted(found, key=lambda r: (len(r[0]), r[0])):
        if not any(stem[:n] in chosen for n in STEM_LENGTHS if n < len(stem)):
            chosen[stem] = weight
    return chosen


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> ToxicityModel:
    """Learn from ``labels.toxic`` on at most ``rows`` labelled documents (see ``labelled_sample``).

    Without both labels in the sample, the given words and default coefficients remain.
    """
    sample = labelled_sample(docs, labels, "toxic", rows).select("text", "label").dropDuplicates()
    model = ToxicityModel(learn_stems(sample))

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([model.features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    seen = sample.select(features("text").alias("x"), "label").collect()
    x, y = np.array([r["x"] for r in seen]).reshape(-1, 3), np.array([r["label"] for r in seen], float)
    if len(set(y.tolist())) == 2:
        model.coefficients = _logistic(x, y)
    return model


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> tuple[float, ...]:
    """Coefficients of a logistic regression, by Newton's method; only slopes are penalized."""
    shrink = penalty * np.diag([0.0, *[1.0] * (x.shape[1] - 1)])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + shrink + 1e-9 * np.eye(len(w))
        w = w + np.linalg.solve(curve, x.T @ (y - p) - shrink @ w)
    return tuple(w.tolist())


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability that each text is toxic; null and empty texts score like clean ones."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [model.features(t.as_py()) for t in texts]
        return pa.array(model.probability(np.array(found, float).reshape(-1, 3)))

    return score(text)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for each row of ``docs``; other columns are ignored."""
    return docs.select("doc_id", toxicity(F.col("text"), model).alias("score"))
