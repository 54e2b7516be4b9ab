"""Line-first cleaning: drop the lines that are not prose, then the documents that lose too much.

A line fails when

* punctuation: over 15 % of its visible bytes are signs rather than letters or digits,
* navigation: over a fifth of its words are bare signs (``Home | News | About``), or it has under
  three words and no closing punctuation,
* boilerplate: it holds one of the phrases in ``BOILERPLATE``.

A document is rejected when it has under ten words, when over a fifth of its words lie in
five-word windows that occur again in it, or when failed lines held over half of its visible text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlake.llm.words import KINDS, SIGN, SPACE, Block, blocks, hashes, runs, windows

#: Phrases of page furniture, matched without regard to ASCII case.
BOILERPLATE = [
    "all rights reserved", "accept cookies", "click here", "cookie policy", "enable javascript", "lorem ipsum",
    "privacy policy", "sign up for our newsletter", "terms of service", "terms of use",
]
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_SIGN_SHARE = 0.15
MAX_BARE_SIGN_WORDS = 0.2
MIN_UNCLOSED_WORDS = 3
MAX_LOST_SHARE = 0.5

_PHRASES = [phrase.encode() for phrase in BOILERPLATE]
_CLOSING = re.compile(rb"(?:[.!?:;]|\xe2\x80\xa6|\xe3\x80\x82)[\"')\]]*\s*$")
_COUNTED_SIGNS = np.isin(np.arange(256), list(b"#*$%&|<>"))

_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "visible_bytes", "lost_bytes",
             "n_failed_lines"]
_SCHEMA = "rest string, " + ", ".join(f"{name} long" for name in _MEASURES)


def _per_text(block: Block, at: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    text = np.searchsorted(block.bounds, at, "right") - 1
    return np.bincount(text, weights, block.n_texts).astype(np.int64)


def _repeated_words(text: np.ndarray, hashed: np.ndarray, n_texts: int) -> np.ndarray:
    """Words per text that lie in a five-word window found at least twice in that text."""
    found, first = windows(hashed, text, 5)
    if not len(found):
        return np.zeros(n_texts, np.int64)
    order = np.lexsort((found, text[first]))
    same = (found[order][1:] == found[order][:-1]) & (text[first][order][1:] == text[first][order][:-1])
    again = np.zeros(len(found), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(hashed), bool)
    for k in range(5):
        covered[first[again] + k] = True
    return np.bincount(text[covered], minlength=n_texts)


def _phrase_positions(raw: bytes) -> np.ndarray:
    """Where boilerplate phrases begin, in order."""
    raw, found = raw.lower(), []
    for phrase in _PHRASES:
        at = raw.find(phrase)
        while at >= 0:
            found.append(at)
            at = raw.find(phrase, at + 1)
    return np.array(sorted(found), np.int64)


def _judge(block: Block) -> tuple[list[bytes | None], np.ndarray]:
    """What is left of each text that has failed lines (None: all of it), and one row of measures per text."""
    data, kind = block.data, KINDS[block.data]
    starts, ends, text = runs(block, (kind != SPACE).astype(np.uint8))
    points = np.concatenate([[0], np.cumsum((kind != SPACE) & ((data & 0xC0) != 0x80))])
    visible = np.concatenate([[0], np.cumsum(kind != SPACE)])
    signs = np.concatenate([[0], np.cumsum(kind == SIGN)])
    bare_sign = np.concatenate([[0], np.cumsum(signs[ends] - signs[starts] == ends - starts)])
    measures = np.zeros((block.n_texts, len(_MEASURES)), np.int64)
    b = block.bounds
    measures[:, 0] = np.bincount(text, minlength=block.n_texts)
    measures[:, 1] = points[b[1:]] - points[b[:-1]]
    measures[:, 2] = _per_text(block, np.flatnonzero(_COUNTED_SIGNS[data]))
    measures[:, 4] = _repeated_words(text, hashes(block, starts, ends), block.n_texts)
    measures[:, 5] = visible[b[1:]] - visible[b[:-1]]

    raw = data.tobytes()
    phrase_at = _phrase_positions(raw)
    breaks = np.flatnonzero(data == 10)
    cleaned = []
    for i in range(block.n_texts):
        inner = breaks[np.searchsorted(breaks, b[i]) : np.searchsorted(breaks, b[i + 1])]
        froms, tos = np.append(b[i], inner + 1), np.append(inner, b[i + 1])
        n_visible = visible[tos] - visible[froms]
        w0, w1 = np.searchsorted(starts, froms), np.searchsorted(starts, tos)
        n_words, n_bare = w1 - w0, bare_sign[w1] - bare_sign[w0]
        failed = (signs[tos] - signs[froms] > MAX_SIGN_SHARE * n_visible) & (n_words >= MIN_UNCLOSED_WORDS)
        failed |= n_bare > MAX_BARE_SIGN_WORDS * n_words
        failed |= np.searchsorted(phrase_at, tos) > np.searchsorted(phrase_at, froms)
        lines, seen = [], set()
        for k, (a, z) in enumerate(zip(froms.tolist(), tos.tolist())):
            line = raw[a:z]
            if n_words[k]:
                measures[i, 3] += line in seen
                seen.add(line)
                if n_words[k] < MIN_UNCLOSED_WORDS and not _CLOSING.search(line):
                    failed[k] = True
            if not failed[k]:
                lines.append(line)
        measures[i, 6] = n_visible[failed].sum()
        measures[i, 7] = failed.sum()
        cleaned.append(b"\n".join(lines) if failed.any() else None)
    return cleaned, measures


def _clean(texts: pa.Array) -> pa.Array:
    cleaned, measures = [], [np.zeros((0, len(_MEASURES)), np.int64)]
    for block in blocks(texts):
        lines, rows = _judge(block)
        cleaned += lines
        measures.append(rows)
    columns = np.concatenate(measures).T
    return pa.StructArray.from_arrays(
        [pa.array(cleaned, pa.binary()).cast(pa.string()), *(pa.array(c) for c in columns)], ["rest", *_MEASURES])


def clean_lines(text: Column) -> Column:
    """What the rules find in a text: a struct of counts, and ``rest``, the text without its failed lines.

    ``rest`` is NULL where no line failed; :func:`cleaned` gives the text for all. ``n_words`` to
    ``n_repeat_words`` describe the text as it came. NULL and empty texts give zeros.
    """
    # Declared nondeterministic so that a filter on the result does not make Spark judge every text twice.
    return F.arrow_udf(_clean, _SCHEMA).asNondeterministic()(text)


def cleaned(text: Column, found: Column) -> Column:
    """The text without its failed lines, from the text and the result of :func:`clean_lines`; NULL gives an empty text."""
    return F.coalesce(found.rest, text, F.lit(""))


def base_failed(found: Column) -> Column:
    """Too short, or too repetitive, whatever its lines look like."""
    return (found.n_words < MIN_WORDS) | (100 * found.n_repeat_words > MAX_REPEAT_PERCENT * found.n_words)


def kept(found: Column) -> Column:
    """Whether a document stays, from the result of :func:`clean_lines`."""
    return ~base_failed(found) & (found.lost_bytes <= MAX_LOST_SHARE * found.visible_bytes)
