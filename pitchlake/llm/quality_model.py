"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-proximal updates.

A text is cut into runs of letters and runs of signs; single runs and neighbouring pairs are hashed
into ``2 ** BITS`` weights. An n-gram that occurs again within the same stretch of 256 words counts under
one shared feature, so that repetition itself has a weight, in long texts no more than in short ones. The score is the sigmoid of the mean weight of the
text's n-grams, scaled, plus a bias: a sparse dot product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.words import KINDS, blocks, hashes, mixed, runs, windows

BITS = 18
AGAIN = 0  # the shared feature of repeated n-grams
MAX_TRAINING_ROWS = 20_000  # labelled texts learned from; more are sampled down by a hash of their id
ROWS_PER_LEARNER = 4_000  # texts one task learns from in sequence; learners are averaged
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-4, 1e-3
SCALE = 20.0  # of the mean weight: a text made of one kind of junk should reach a sure verdict


def _features(texts: pa.Array):
    """Per block: the number of texts, and text, slot and value of every feature."""
    for block in blocks(texts):
        starts, ends, text = runs(block, KINDS[block.data])
        single = hashes(block, starts, ends)
        pairs, first = windows(single, text, 2)
        found, of = np.concatenate([single, pairs]), np.concatenate([text, text[first]])
        stretch = np.arange(len(text)) >> 8
        near = np.concatenate([stretch, stretch[first]]) + of * len(text)
        own = found ^ mixed(near.astype(np.uint64))
        _, at = np.unique(own, return_index=True)
        slots = np.full(len(found), AGAIN)
        slots[at] = 1 + (found[at] % np.uint64((1 << BITS) - 1)).astype(np.int64)
        size = np.maximum(np.bincount(of, minlength=block.n_texts), 1)
        yield block.n_texts, of, slots, SCALE / size[of]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _learn(examples: list[tuple[np.ndarray, np.ndarray, int]], bias: float) -> np.ndarray:
    """Weights after ``EPOCHS`` passes of FTRL-proximal updates over (slots, values, label) examples."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for at, x, label in examples:
            w = weights(at)
            g = (_sigmoid(bias + w @ x) - label) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    return weights(slice(None))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> tuple[np.ndarray, float]:
    """Weights and bias from the labelled rows of ``docs``; 1 labels a good text.

    At most ``MAX_TRAINING_ROWS`` labelled ids are used, drawn by a hash of the id, and each id counts
    once. Rows without a label or text are left out. Without any example a text is held to be good at
    odds of nine to one, which is also what the bias starts from.
    """
    sample = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(MAX_TRAINING_ROWS))
    good, total = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    bias = float(np.log((good + 9) / (total - good + 1)))
    learners = max(1, round(total / ROWS_PER_LEARNER))
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
             .join(F.broadcast(sample), "id"))

    def learn(batches):
        examples = []
        for batch in batches:
            wanted, first = batch.column("label").to_numpy(zero_copy_only=False), 0
            for n_texts, of, slots, values in _features(batch.column("text")):
                keys, index = np.unique(of * (1 << BITS) + slots, return_inverse=True)
                values = np.bincount(index, values)
                cuts = np.searchsorted(keys, np.arange(n_texts + 1) << BITS)
                slots, values = (keys & (1 << BITS) - 1).astype(np.int32), values.astype(np.float32)
                examples += [(slots[a:b], values[a:b], wanted[first + i])
                             for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                first += n_texts
        if examples:
            weights = _learn(examples, bias)
            used = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["slot", "weight"])

    learned = (texts.repartition(learners, F.xxhash64("id")).sortWithinPartitions(F.xxhash64("id", F.lit(1)), "text")
               .mapInArrow(learn, "slot long, weight double").groupBy("slot").agg((F.sum("weight") / learners).alias("weight")))
    weights = np.zeros(1 << BITS, np.float32)
    for slot, weight in learned.collect():  # one number per feature slot
        weights[slot] = weight
    return weights, bias


def score(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """How likely a text is a good one, 0 to 1. NULL and empty texts get the score of the bias alone."""
    weights, bias = model

    @F.arrow_udf("double")
    def good(texts: pa.Array) -> pa.Array:
        sums = [np.bincount(of, weights[slots] * values, n_texts) for n_texts, of, slots, values in _features(texts)]
        return pa.array(_sigmoid(bias + np.concatenate([np.zeros(0), *sums])))

    return good(text)
