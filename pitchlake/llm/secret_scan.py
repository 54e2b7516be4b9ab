"""Secrets in texts: fixed patterns for known kinds, and two character models for what no pattern names.

The patterns find assignments such as ``password = ...``, access key ids and long hexadecimal strings. Every
other run of key characters is judged by how its characters follow each other: one Markov model is
trained on random strings, one on ordinary words and identifiers, and a run is reported when the
logarithm of its likelihood ratio reaches ``THRESHOLD``. Both models ignore letter case, so that words in capitals
stay ordinary.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of spans in the order in which those with the same start are listed.
KINDS = ["assign", "access", "hex", "random"]
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")
MIN_VALUE = 12  # characters of an assigned value

MIN_RUN = 16  # characters a run needs to be judged by the models
_RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_RUN},}}")
_SAMPLE_RUN = r"[A-Za-z0-9+/_=-]{6,}"
PRIOR = 5  # times every step counts as seen beforehand, so that steps rare in both kinds of samples tell little
THRESHOLD = 12.0  # natural logarithm of how much likelier a run must be as a random string

MAX_TRAINING_DOCS = 20_000  # documents whose words teach the model of ordinary strings, drawn by a hash of their id

# Character classes: letters in either case, digits, and 0 for signs and the start of a string.
_CLASS = np.zeros(256, np.uint8)
for _n, _c in enumerate(b"abcdefghijklmnopqrstuvwxyz0123456789", 1):
    _CLASS[[_c, ord(chr(_c).upper())]] = _n
N_CLASSES = int(_CLASS.max()) + 1
DIGITS = slice(27, 37)


def _steps(value: str) -> np.ndarray:
    """Every character of a string with the one before it, as one number."""
    classes = _CLASS[np.frombuffer(value.encode("ascii", "replace"), np.uint8)].astype(np.int64)
    return np.concatenate([[0], classes[:-1]]) * N_CLASSES + classes


def labelled_samples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Training strings ``value, random``: words and identifiers of ``docs``, and as many random strings.

    The ordinary ones are the distinct runs of key characters in at most ``MAX_TRAINING_DOCS`` documents,
    without those that a pattern reports. Each of them seeds one random string, the digest of the run
    written in base 64 or in hexadecimal digits.
    """
    ids = (docs.select(F.col(id_col).alias("id")).where("id is not null").distinct()
           .orderBy(F.xxhash64("id"), "id").limit(MAX_TRAINING_DOCS))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(ids), "id")
    known = F.col("value").rlike(f"{_ACCESS.pattern}|{_HEX.pattern}|=")
    ordinary = texts.select(F.explode(F.regexp_extract_all("text", F.lit(_SAMPLE_RUN), 0)).alias("value")).where(~known).distinct()
    digest = F.sha2("value", 256)
    made_up = F.when(F.crc32("value") % 4 == 0, digest).otherwise(F.base64(F.unhex(digest)))
    return ordinary.select(F.explode(F.array(
        F.struct("value", F.lit(False).alias("random")), F.struct(made_up.alias("value"), F.lit(True).alias("random")))).alias("s")).select("s.*")


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of every step from one character to the next, from strings ``value, random``.

    The steps are counted over all samples in parallel; only one number per pair of characters and label comes
    back. Without samples all ratios are 0. NULL strings are left out.
    """

    def counted(batches):
        seen = np.zeros((2, N_CLASSES**2), np.int64)
        for batch in batches:
            for value, random in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                np.add.at(seen[int(random)], _steps(value), 1)
        random, step = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(random), pa.array(step), pa.array(seen[random, step])], ["random", "step", "n"])

    steps = (samples.select("value", "random").where("value is not null and random is not null")
             .mapInArrow(counted, "random long, step long, n long").groupBy("random", "step").agg(F.sum("n")))
    seen = np.full((2, N_CLASSES, N_CLASSES), float(PRIOR))
    for random, step, n in steps.collect():  # at most 2 * N_CLASSES ** 2 rows
        seen[random].flat[step] += n
    seen[:, :, 0] = 0
    ordinary, made_up = np.log(np.maximum(seen / seen.sum(axis=2, keepdims=True), 1e-9))
    ratios = made_up - ordinary
    # Signs also join words to paths, and digits follow digits in every number or date: such steps tell nothing.
    ratios[0] = ratios[:, 0] = 0
    ratios[DIGITS, DIGITS] = 0
    return ratios.ravel()


def likelihood_ratio(value: str, model: np.ndarray) -> float:
    """Logarithm of how much likelier ``value`` is as a random string than as an ordinary one."""
    return float(model[_steps(value)].sum())


def _spans(text: str, model: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, kind number and end of every secret in a text."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= MIN_VALUE]
    found += [(m.start(), kind, m.end()) for kind, pattern in ((1, _ACCESS), (2, _HEX)) for m in pattern.finditer(text)]
    found.sort()
    known, at, reach = list(found), 0, 0
    for m in _RUN.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            reach, at = max(reach, known[at][2]), at + 1
        if reach <= m.start() and likelihood_ratio(m[0], model) >= THRESHOLD:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def scan(text: Column, model: np.ndarray) -> Column:
    """Secrets of a whole text, ``array<struct<kind, start, end>>`` in order of start, then kind.

    Positions count characters from 0, the end is exclusive. Spans of one kind never overlap, those of different patterns may;
    the models only report runs that no pattern touches. NULL and empty texts have none.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def secrets(texts: pa.Array) -> pa.Array:
        counts, flat = [0], []
        for first in range(0, len(texts), 256):
            for value in texts.slice(first, 256).to_pylist():
                if value:
                    flat += _spans(value, model)
                counts.append(len(flat))
        starts, kinds, ends = (np.array([s[k] for s in flat], np.int32) for k in range(3))
        names = pa.DictionaryArray.from_arrays(pa.array(kinds), pa.array(KINDS)).cast(pa.string())
        spans = pa.StructArray.from_arrays([names, pa.array(starts), pa.array(ends)], ["kind", "start", "end"])
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), spans)

    return secrets(text)


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
