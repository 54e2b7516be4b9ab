"""Which tokens of two tokenizers stand for the same bytes of a text.

One tokenizer is a byte-level BPE, the other a SentencePiece model. Both report which part of the text each token
covers: the first in characters, the second in spans of its result message. These cuts are exact
wherever a token ends with a whole character. Tokens that share a character, such as the bytes of an emoji, are
told apart by the bytes they decode to.

No token of either vocabulary runs on across a single space between two words. Texts are therefore
cut there, and each distinct word is aligned once per Python worker, together with all other new words of its batch.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchlake.llm.bpe import byte_alphabet
from pitchlake.llm.tables import stored

CHUNK_LINKS = 2_000_000  # links after which a chunk of texts is closed; a longer text is a chunk of its own
MAX_REMEMBERED = 3_000_000  # characters of the words remembered per Python worker
MAX_PAIRS = 2_000_000  # linked pairs of tokens numbered per Python worker

# White space beside a space, or at either end: such texts are cut by _WORD_START alone.
_LOOSE = re.compile(r"\A\s|\s\Z| \s|\s ")
_WORD_START = re.compile(r"(?<=\S) (?=\S)")


def token_ends(spans: np.ndarray, sizes: np.ndarray, byte_at: np.ndarray) -> np.ndarray:
    """Byte offset at which each token ends.

    ``spans`` holds the first and last position that each token covers, ``sizes`` how many bytes it decodes to and
    ``byte_at`` the byte offset of every position. A span gives the cut unless the token has only
    part of a character: then it is empty, or the next one begins before its end.
    """
    first, last = spans.T
    partial = first == last
    partial[:-1] |= first[1:] < last[:-1]
    return np.where(partial, np.cumsum(sizes), byte_at[last])


def words_of(text: str) -> list[str]:
    """A text cut at the single spaces between words; white space of any other form stays inside."""
    return _WORD_START.split(text) if _LOOSE.search(text) else text.split(" ")


class Aligner(dict):
    """Aligns the tokens of both tokenizers; as a dict it maps the words seen so far to their alignment.

    An alignment is ``(groups, n_a, n_b, n_groups, links)``: groups as text, each with a semicolon behind it, and the
    numbers in ``pairs`` of the linked tokens. It is ``None`` for a word that the tokens do not give back byte by byte.
    """

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        super().__init__()
        self.byte_level = Tokenizer.from_str(tokenizer_json)
        self.byte_level.encode_special_tokens = True  # written out in a text, they are plain text
        self.byte_level.no_truncation()
        self.byte_level.no_padding()
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        alphabet, vocabulary = byte_alphabet(), self.byte_level.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(alphabet[c] for c in token) if set(token) <= alphabet.keys() else token.encode()
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, tokens))) for tokens in (self.a_bytes, self.b_bytes))
        most = max(len(self.a_bytes), len(self.b_bytes))
        self.shown = [f"{i}{sign}" for sign in ",|;" for i in range(most)]  # an id and the sign that follows it
        self.shown_sizes = np.array(list(map(len, self.shown)))
        self.pairs: dict[int, int] = {}
        self.remembered = 0

    def align(self, texts: list[str | None]) -> list[list[tuple] | None]:
        """Per text, the alignments of its words in order; ``None`` if it has no words or one of them has no alignment."""
        cut = [words_of(text) if text else [] for text in texts]
        new = {word for words in cut for word in words if word not in self}
        self.remembered += sum(map(len, new))
        apart = [word for word in new if word[0].isspace() or word[-1].isspace()]
        for word in apart:
            self._learn([word])
        self._learn(list(new.difference(apart)))
        found = [list(map(self.__getitem__, words)) for words in cut]
        return [None if not words or None in words else words for words in found]

    def forget(self) -> None:
        """Drop what was remembered once it takes too much memory; pairs are then numbered anew."""
        if self.remembered > MAX_REMEMBERED or len(self.pairs) > MAX_PAIRS:
            self.clear()
            self.pairs, self.remembered = {}, 0

    def _learn(self, words: list[str]) -> None:
        """Align words by encoding them as one text. If that does not give the text back, halves are tried."""
        if not words:
            return
        text = " ".join(words)
        raw = f" {text}".encode()
        first = self.byte_level.encode(f" {text}", add_special_tokens=False)
        second = [(p.id, p.begin, p.end) for p in self.pieces.encode(text, return_type="proto").pieces]
        a, b = first.ids, [p[0] for p in second]
        if not b"".join([self.a_bytes[i] for i in a]) == raw == b"".join([self.b_bytes[i] for i in b]):
            if len(words) == 1:
                self[words[0]] = None
            else:
                self._learn(words[: len(words) // 2])
                self._learn(words[len(words) // 2 :])
            return
        data = np.frombuffer(raw, np.uint8)
        characters = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        spans = np.fromiter(chain.from_iterable(first.offsets), np.int64, 2 * len(a)).reshape(-1, 2)
        a_ends = token_ends(spans, self.a_sizes[a], characters)
        spans = np.fromiter(chain.from_iterable(second), np.int64, 3 * len(b)).reshape(-1, 3)[:, 1:]
        b_ends = token_ends(spans, self.b_sizes[b], np.arange(1, len(data) + 1))  # its text lacks the first space
        a, b = np.array(a), np.array(b)

        # Numbers of tokens that have ended before each byte.
        a_done, b_done = (np.cumsum(np.bincount(ends + 1, minlength=len(data) + 2)) for ends in (a_ends, b_ends))
        # Between two neighbouring ends there is one token of each kind, and these two are linked.
        a_cut, b_cut = (np.diff(done) > 0 for done in (a_done, b_done))
        ends, groups = np.flatnonzero(a_cut | b_cut), np.flatnonzero(a_cut & b_cut)
        linked = a[a_done[ends]] << 32 | b[b_done[ends]]
        links = np.array([self.pairs.setdefault(pair, len(self.pairs)) for pair in linked.tolist()], np.int32)

        # A group shows its first tokens, then its second ones: each id with the sign behind it.
        a_last, b_last = a_done[groups + 1], b_done[groups + 1]
        a_group, b_group = np.searchsorted(groups, a_ends), np.searchsorted(groups, b_ends)
        order = np.empty(len(a) + len(b), np.int64)
        most = len(self.shown) // 3
        a[a_last - 1] += most
        b[b_last - 1] += 2 * most
        order[np.arange(len(a)) + np.append(0, b_last)[a_group]] = a
        order[np.arange(len(b)) + a_last[b_group]] = b
        shown, shown_at = "".join([self.shown[i] for i in order.tolist()]), np.append(0, np.cumsum(self.shown_sizes[order]))

        at = np.append(0, np.cumsum([len(word.encode()) + 1 for word in words]))
        n_a, n_b = a_done[at + 1], b_done[at + 1]
        n_groups, link_at, text_at = np.searchsorted(groups, at, "right"), np.searchsorted(ends, at, "right"), shown_at[n_a + n_b]
        sizes = zip(*(np.diff(n).tolist() for n in (n_a, n_b, n_groups)))
        links, link_at, text_at = links.tobytes(), (4 * link_at).tolist(), text_at.tolist()
        for n, (word, size) in enumerate(zip(words, sizes)):
            self[word] = (shown[text_at[n] : text_at[n + 1]], *size, links[link_at[n] : link_at[n + 1]])


@lru_cache(maxsize=1)
def aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """The aligner of two tokenizer files, built once per Python worker."""
    return Aligner(tokenizer_json, piece_model)


_PAIRS = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int64())])


def align(docs: DataFrame, tokenizer_json: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Aligned tokens per text: ``id, n_a, n_b, n_groups, n_links, groups``.

    ``groups`` lists the smallest stretches at whose ends tokens of both tokenizers end, as
    ``a1,a2|b1;a3|b2,b3``. NULL and empty texts have no tokens, nor do texts that the tokens do not give back byte by
    byte (those with U+2581, which a SentencePiece model reads as a space).

    Three more columns serve :func:`link_counts`: the texts of one ``chunk`` number their ``links`` by the chunk's
    list of distinct ``pairs``, which comes in a row of its own, without an ``n_a``.
    """
    schema = (f"chunk long, id {docs.schema[id_col].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long,"
              " groups string, links binary, pairs array<struct<a: int, b: int, times: long>>")

    def chunk_rows(number, ids, found, known):
        """The texts of a chunk, then its pairs of tokens."""
        links = np.frombuffer(b"".join(f[5] for f in found), np.int32)
        times = np.bincount(links, minlength=len(known))
        used = np.flatnonzero(times)
        place = np.zeros(len(known), np.int32)
        place[used] = np.arange(len(used))
        links, sizes = place[links].tobytes(), [0, *np.cumsum([len(f[5]) for f in found]).tolist()]
        tokens = np.fromiter(known, np.int64, len(known))[used]
        columns = [(tokens >> 32).astype(np.int32), tokens.astype(np.int32), times[used]]
        pairs = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_PAIRS))
        n = len(found)
        columns = [pa.array([number] * (n + 1)), pa.concat_arrays([*ids, pa.nulls(1, ids[0].type)])]
        columns += [pa.array([*(f[k] for f in found), None], pa.int64()) for k in range(4)]
        columns += [pa.array([*(f[4] for f in found), None], pa.string()),
                    pa.array([*(links[a:b] for a, b in zip(sizes, sizes[1:])), None], pa.binary()),
                    pa.ListArray.from_arrays(pa.array([None] * n + [0, len(pairs)], pa.int32()), pairs)]
        return pa.RecordBatch.from_arrays(columns, ["chunk", "id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "pairs"])

    def aligned(batches):
        from pyspark import TaskContext

        both = aligner(tokenizer_json, piece_model)
        both.forget()
        number, ids, found, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for first in range(0, len(batch), 64):
                part = batch.slice(first, 64)
                ids.append(part.column(0))
                for words in both.align(part.column(1).to_pylist()):
                    if words:
                        groups, n_a, n_b, n_groups, links = zip(*words)
                        links = b"".join(links)
                        found.append((sum(n_a), sum(n_b), sum(n_groups), len(links) // 4, "".join(groups)[:-1], links))
                    else:
                        found.append((0, 0, 0, 0, "", b""))
                    size += found[-1][3]
                if size >= CHUNK_LINKS:
                    yield chunk_rows(number, ids, found, both.pairs)
                    number, ids, found, size = number + 1, [], [], 0
                    both.forget()
        if found:
            yield chunk_rows(number, ids, found, both.pairs)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(aligned, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """The rows of :func:`align` with ``n_best`` and ``count_sum``, drawn from all texts together.

    The count of a pair of tokens is how many links of the corpus join it. ``count_sum`` adds up the counts
    of a text's links; ``n_best`` tells how many of them join their second token to one of its most
    frequent partners. ``aligned`` may have lost or changed its ``groups`` column.

    Pairs are counted from one list per chunk, and each chunk then gets the counts of its own pairs, so
    neither a frequent pair nor the list of all pairs has to fit in one task.
    """
    aligned = stored(aligned, "token-links")
    pairs = aligned.where("n_a is null").select("chunk", F.posexplode("pairs").alias("place", "pair")).select("chunk", "place", "pair.*")
    totals = pairs.groupBy("a", "b").agg(F.sum("times").alias("total"))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))  # at most one row per token of the vocabulary
    totals = totals.join(F.broadcast(highest), "b").select("a", "b", "total", (F.col("total") == F.col("highest")).alias("best"))
    counts = pairs.join(totals, ["a", "b"]).select(F.col("chunk").alias("of"), "place", "total", "best")
    texts = aligned.where("n_a is not null").drop("pairs")
    kept = [f for f in texts.schema.fields if f.name not in ("chunk", "links")]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in kept] + ["n_best long", "count_sum long"])

    def summed(texts: pa.Table, counts: pa.Table) -> pa.Table:
        total, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
        place = counts.column("place").to_numpy()
        total[place], best[place] = counts.column("total").to_numpy(), counts.column("best").to_numpy()
        found = []
        for links in texts.column("links").to_pylist():
            links = np.frombuffer(links, np.int32)
            found.append((int(best[links].sum()), int(total[links].sum())))
        out = texts.select([f.name for f in kept])
        for k, name in enumerate(["n_best", "count_sum"]):
            out = out.append_column(name, pa.array([f[k] for f in found], pa.int64()))
        return out

    return texts.groupBy("chunk").cogroup(counts.groupBy("of")).applyInArrow(summed, schema)
