"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Most texts are unlabelled, and some of those are toxic, so they can't be taken
as negatives.  The risk of a scorer is therefore estimated from the two samples
and the share of toxic text: what unlabelled text costs as negatives, less what
its toxic part costs, which the confirmed examples tell.  That difference can't
truly be below zero; where the estimate is, the fit has begun to memorise the
unlabelled sample, and the step goes the other way.

The unlabelled sample consists of labelled texts whose labels are hidden from the
fit, so both samples are bounded and the share of toxic text is theirs.  Beside
words, their beginnings count: an insult stays one with another ending.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.catalog import table
from kedai.llm.linear import Sample, drawn, fit, hashed_rows, score

#: Labelled texts that a fit uses at most, about: toxic examples, and any texts with their labels hidden.
MOST_TOXIC, MOST_HIDDEN = 3_000, 6_000
#: Bytes of word beginnings that count beside whole words.
STEMS = (5, 6, 7, 8)
#: A document at or above this score counts as toxic.
THRESHOLD = 0.3


def train(texts: Sample, toxic: np.ndarray, hidden: np.ndarray, prior: float) -> np.ndarray:
    """Weights that minimise the non-negative risk with the logistic loss.

    ``toxic`` and ``hidden`` choose the rows of ``texts`` that serve as examples and
    as unlabelled text; a row may serve as both.
    """
    examples, others = toxic / toxic.sum(), hidden / hidden.sum()

    def slopes(scores: np.ndarray) -> np.ndarray:
        chance = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
        negative = np.logaddexp(0, scores)
        if others @ negative >= prior * (examples @ negative):
            return others * chance - prior * examples
        return (prior * examples - others) * chance
    return fit(slopes, texts, float(np.log(prior / (1 - prior))), sparsity=0.1 * prior * toxic.sum() ** -0.5)


def learn(docs: DataFrame, labels: DataFrame) -> np.ndarray | None:
    """Weights from the texts in ``docs`` that ``labels`` (doc_id, toxic) covers; None without toxic examples.

    Only labels of 1 serve as examples; all labels together give the share of toxic
    text.  The rows to read are chosen among the labels first, so no text is shuffled.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total, positive = known.agg(F.count("*"), F.sum("toxic")).first()
    if not positive:
        return None
    example = (F.col("toxic") == 1) & drawn(MOST_TOXIC / positive, "doc_id")
    chosen = known.select("doc_id", example.alias("example"), drawn(MOST_HIDDEN / total, "doc_id", F.lit("hidden")).alias("hidden")).where("example or hidden")
    texts, rows = hashed_rows(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "example", "hidden", stems=STEMS)
    toxic, hidden = np.array([r[1:] for r in rows], bool).reshape(-1, 2).T
    del rows
    return train(texts, toxic, hidden, min(0.9, positive / total)) if toxic.any() and hidden.any() else None


def fold(doc_id: str = "doc_id"):
    """0 to 3 by the CRC-32 of the doc_id's digits; fold 2 is held out."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), F.lit(4))


def weights_for(spark: SparkSession, root: str) -> np.ndarray | None:
    """Weights learned from the labelled documents of ``root`` outside the held-out fold."""
    docs = table(spark, root, "documents").select("doc_id", "text").where(fold() != 2)
    return learn(docs, table(spark, root, "labels").select("doc_id", "toxic").where(fold() != 2))


def with_score(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """``docs`` with ``score``: 0 to 1, higher for likelier toxic; 0 where nothing was learned."""
    return docs.withColumn("score", F.lit(0.0) if weights is None else score(F.col("text"), weights, stems=STEMS))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity: ``doc_id, held_out, score, predicted``.

    Empty and null texts get the score of a text without words.  Repeated rows
    are scored alike.
    """
    docs = with_score(table(spark, root, "documents").select("doc_id", "text"), weights_for(spark, root))
    return docs.select("doc_id", (fold() == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
