"""A quality classifier learned without labels.

Simple rules vote on each document, or abstain.  Text can be bad in as many ways
as there are rules, and most rules see nothing wrong with the others' faults.
Expectation-maximisation finds how each rule votes on good text and on each kind
of bad text, and so gives every pattern of votes a probability of good text.  A linear scorer over hashed word
shapes learns these probabilities and then judges all documents, also where no
rule votes.  Faults that word shapes don't show, such as repeated words, are left
to the rules: a text is as good as the worse of both judgements.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.catalog import table
from kedai.llm.linear import fit, sample_rows, score

#: Documents that the scorer is fitted to at most, about.
MOST_ROWS = 15_000


def shapes() -> np.ndarray:
    """Byte codes that keep only a word's shape: case, digits and punctuation."""
    codes = np.arange(256, dtype=np.uint8)
    codes[65:91], codes[97:123], codes[48:58], codes[128:] = 65, 97, 48, 97
    codes[[9, 10, 11, 12, 13, 32]] = 0
    codes[0] = 1
    return codes


def votes(text: Column) -> dict[str, Column]:
    """Each rule's vote on a text: 1 good, 0 bad, null no opinion."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))

    def share(characters: str) -> Column:
        return F.regexp_count(text, F.lit(characters)) / size

    def rule(good: Column, bad: Column) -> Column:
        return F.when(bad, 0).when(good, 1)
    return {
        "symbols": rule(share("[#*$%&|<>]") < 0.001, share("[#*$%&|<>]") > 0.02),
        "capitals": rule(share("\\p{Lu}") < 0.1, share("\\p{Lu}") > 0.3),
        "exclamations": rule(share("!") < 0.002, share("!") > 0.02),
        "repeats": rule(F.lit(None).cast("boolean"), share("\\b(\\w{2,}) \\1 \\1\\b") > 0.005),
        "sentences": rule(share("\\p{Ll}[.,]\\s") > 0.005, share("[.,]\\s") < 0.001),
        "length": rule(size > 300, size < 60),
    }


def rule_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """How often each rule is right on bad and on good text, and each pattern's probability of good text.

    ``patterns`` has a row for each pattern of votes (nan: none).  Texts are good
    or of one kind of bad for each rule; a vote for, one against and none are
    three outcomes, each with a chance of its own in each kind.  The start takes a
    text as bad once any rule says so, in the kinds of the rules that do.
    """
    bad, good = patterns == 0, patterns == 1
    seen = np.stack([bad, good, ~(bad | good)], 2).astype(float)
    faults = bad + 0.01
    chance = np.where(bad.any(1), 0.1, 0.95)
    kinds = np.column_stack([chance, faults * ((1 - chance) / faults.sum(1))[:, None]])
    for _ in range(rounds):
        mass = kinds * counts[:, None]
        votes_of = np.einsum("pc,pko->cko", mass, seen) + 0.5
        votes_of /= votes_of.sum(2, keepdims=True)
        prior = (mass.sum(0) + 0.5) / (mass.sum() + 0.5 * mass.shape[1])
        logs = np.log(prior) + np.einsum("pko,cko->pc", seen, np.log(votes_of))
        kinds = np.exp(logs - logs.max(1, keepdims=True))
        kinds /= kinds.sum(1, keepdims=True)
    chance = kinds[:, 0]
    right = [((own * share[:, None]).sum(0) + 0.5) / (((bad | good) * share[:, None]).sum(0) + 1) for own, share in ((bad, (1 - chance) * counts), (good, chance * counts))]
    return np.stack(right), chance


def with_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with ``score``, the probability of good text, and ``kept`` where it is 0.5 or more.

    The rules' accuracies rest on the votes on all documents.  Null and empty
    texts are scored as texts without words; an empty table stays empty.
    """
    rules = votes(F.col("text"))
    pattern = F.concat_ws(",", *(F.coalesce(v.cast("string"), F.lit("nan")) for v in rules.values()))
    seen = docs.groupBy(pattern.alias("pattern")).count().collect()
    if not seen:
        return docs.withColumns({"score": F.lit(0.0), "kept": F.lit(False)})
    _, chance = rule_accuracies(np.array([[float(v) for v in r[0].split(",")] for r in seen]), np.array([r[1] for r in seen]))
    by_pattern = {r[0]: c for r, c in zip(seen, chance, strict=True)}
    sample, rows = sample_rows(docs, MOST_ROWS, pattern.alias("pattern"), codes=shapes())
    wanted = np.array([by_pattern[r["pattern"]] for r in rows])

    def slopes(scores: np.ndarray) -> np.ndarray:
        return (1 / (1 + np.exp(-np.clip(scores, -30, 30))) - wanted) / max(1, len(wanted))
    by_rules = F.element_at(F.create_map(*(F.lit(x) for r, c in by_pattern.items() for x in (r, float(c)))), pattern)
    made = docs.withColumn("score", F.least(score(F.col("text"), fit(slopes, sample, 0.0, sparsity=1e-4), shapes()), by_rules))
    return made.withColumn("kept", F.col("score") >= 0.5)


def weak_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's learned quality score and verdict."""
    return with_quality(table(spark, root, "documents").select("doc_id", "text")).drop("text")
