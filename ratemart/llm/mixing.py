"""Mixing documents so that each domain has its target share of the words.

Few documents name their domain. A naive Bayes classifier learned from those that do gives
every document a soft membership in all domains. Each document then gets a rate, how often
it is to occur in the mix: the rates nearest to 1 in the sense of projected gradient descent
whose expected words per domain match the targets. The documents stay where they are; one
step of the descent aggregates them to one number per domain. Only SQL functions are used.
"""

from __future__ import annotations

import json
import math
import warnings
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemart.llm.line_rules import let, words

TRAINING_TEXTS = 2000  # labelled documents to learn from, chosen by a hash of their id
FEATURES = 4096
EVIDENCE = 20  # words whose evidence a membership rests on, so that long texts stay soft
TOLERANCE = 0.002  # of all words, by which a domain may miss its target
PATIENCE = 10  # steps after which the largest miss must have shrunk by a tenth


def _features(text: Column) -> Column:
    return F.transform(words(F.lower(text)), lambda w: F.pmod(F.xxhash64(w), F.lit(FEATURES)).cast("int"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda s, x: s + x)


def _lookup(table: list[float]) -> Callable[[Column], Column]:
    values = F.from_json(F.lit(json.dumps(table)), "array<double>")  # a constant, computed once per plan
    return lambda i: F.get(values, i)


def log_likelihoods(docs: DataFrame, labelled: DataFrame) -> dict[str, list[float]]:
    """Per domain, the log-probability of each word feature, from ``labelled`` (doc_id, domain)."""
    chosen = (
        labelled.where("domain is not null and doc_id is not null").groupBy("doc_id").agg(F.min("domain").alias("domain"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("domain", F.explode(_features(F.col("text"))).alias("f"))
    counts: dict[str, list[float]] = {}
    for domain, feature, n in rows.groupBy("domain", "f").count().collect():
        counts.setdefault(domain, [0.5] * FEATURES)[feature] += n
    totals = {d: sum(c) for d, c in counts.items()}
    return {d: [math.log(n / totals[d]) for n in counts[d]] for d in sorted(counts)}


def memberships(docs: DataFrame, model: dict[str, list[float]]) -> DataFrame:
    """(doc_id, n_words, membership): the posterior of each domain, in the model's order."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def posterior(f: Column) -> Column:
        share = F.least(F.size(f), F.lit(EVIDENCE)) / F.greatest(F.size(f), F.lit(1))
        sums = [_total(F.transform(f, _lookup(table))) * share for table in model.values()]
        odds = let(F.array(*sums), lambda s: F.transform(s, lambda x: F.exp(x - F.array_max(s))))
        even = let(odds, lambda o: let(_total(o), lambda t: F.transform(o, lambda x: x / t)))
        return F.struct(F.size(f).cast("long").alias("n_words"), even.alias("membership"))

    found = docs.select("doc_id", F.explode(F.array(let(_features(text), posterior))).alias("m"))
    return found.select("doc_id", "m.n_words", "m.membership")


def _dot(a: Column, b: Column) -> Column:
    return _total(F.zip_with(a, b, lambda x, y: x * y))


def rates(members: DataFrame, targets: list[float]) -> tuple[Column, list[float]]:
    """The rate of a row of ``members`` as an expression, and the words per domain it leads to.

    ``targets`` are words per domain. A rate is 1 moved by all steps of the descent, and kept
    from falling below 0 at each, so the rows themselves need not be rewritten.
    """
    size, p = F.col("n_words"), F.col("membership")
    domains = range(len(targets))
    pairs = [F.sum(size * F.get(p, F.lit(i)) * F.get(p, F.lit(j))) for i in domains for j in domains]
    gram = [x or 0.0 for x in members.agg(*pairs).first()]
    scale = [max(gram[i * len(targets) + i], 1e-9) for i in domains]
    # With every domain scaled by its own size, no eigenvalue exceeds the largest row sum.
    pace = 1 / max(sum(gram[i * len(targets) + j] / math.sqrt(scale[i] * scale[j]) for j in domains) for i in domains) if sum(gram) else 0
    steps: list[list[float]] = []
    misses: list[float] = []
    while True:
        moves = F.from_json(F.lit(json.dumps(steps)), "array<array<double>>")
        rate = F.aggregate(moves, F.lit(1.0), lambda r, v: F.greatest(F.lit(0.0), r - _dot(p, v)))
        sums = [F.sum(size * rate_p) for rate_p in (F.col("rate") * F.get(p, F.lit(i)) for i in domains)]
        now = [x or 0.0 for x in members.withColumn("rate", rate).agg(*sums).first()]
        error = [a - b for a, b in zip(now, targets, strict=True)]
        misses.append(max(map(abs, error)))
        stuck = len(misses) > PATIENCE and misses[-1] > 0.9 * misses[-1 - PATIENCE]
        if misses[-1] <= TOLERANCE * sum(targets) or stuck:
            return rate, now
        steps.append([pace * e / s for e, s in zip(error, scale, strict=True)])


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_words, membership, rate and copies.

    ``weights`` are the wanted shares of the domains; those that no labelled document has are
    left out. A domain without a stated weight keeps the words it has, and the others share the
    rest; only a weight of 0 removes one. The mix has as many words as ``docs``. Targets that the
    documents' memberships do not allow are missed, with a warning that names the words reached.
    copies is the rate rounded up or down by a hash of the doc_id, so that on average it is
    the rate. Without labelled documents, and for texts without words, it is 1.
    """
    model = log_likelihoods(docs, labelled)
    if not model:
        plain = F.size(words(F.coalesce(F.col("text").cast("string"), F.lit("")))).cast("long")
        none = F.array().cast("array<double>")
        return docs.select("doc_id", plain.alias("n_words"), none.alias("membership"), F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    members = memberships(docs, model).checkpoint()
    own = [F.sum(F.col("n_words") * F.get("membership", F.lit(i))) for i in range(len(model))]
    present = dict(zip(model, (x or 0.0 for x in members.agg(*own).first()), strict=True))
    stated = {d: weights[d] for d in model if d in weights}
    free = sum(present[d] for d in stated) / (sum(stated.values()) or 1.0)
    targets = [stated[d] * free if d in stated else present[d] for d in model]
    rate, reached = rates(members, targets)
    if any(abs(a - b) > TOLERANCE * sum(targets) for a, b in zip(reached, targets, strict=True)):
        missed = ", ".join(f"{d}: {a:.0f} of {b:.0f}" for d, a, b in zip(model, reached, targets, strict=True))
        warnings.warn(f"the mix misses its targets; words reached: {missed}", stacklevel=2)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    return members.withColumn("rate", F.when(F.col("n_words") > 0, rate).otherwise(1.0)).withColumn(
        "copies", (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")).cast("int")
    )


def mixed(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``docs`` with each document as often as its copies say; rows without doc_id stay once."""
    copies = mix(docs, labelled, weights).where("doc_id is not null").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    own = docs.join(copies.select("doc_id", F.col("copies").alias("copies of the mix")), "doc_id", "left")
    times = F.coalesce("copies of the mix", F.lit(1))
    return own.where(times > 0).withColumn("copy of the mix", F.explode(F.sequence(F.lit(1), times))).select(docs.columns)
