"""Aligned tokens against a plain version that encodes whole texts and compares every pair of byte ranges."""

import collections
import os
import random
from itertools import accumulate

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchlake.llm import bpe, token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    None, "", " ", "  ", "\n", "a", " a", "a ", "a  b", "Hello wörld 中😀x", "tab\tand\x0b more \x00", "it's  we'll\n\n x <|endoftext|> <s> </s>",
    "a ▁ b", "é" * 40, "\U0001faac\U0001f9ff ꙮ", "word " * 3000, "x" * 20_000, "a ", " b　 c", "same words", "same words",
]


def _plain(texts):
    """Per text: tokens of both kinds, groups and linked pairs."""
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    alphabet = bpe.byte_alphabet()
    found = []
    for text in texts:
        raw = f" {text}".encode() if text else b""
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == raw:
            a, b, a_bytes, b_bytes = [], [], [], []
        a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
        groups, start = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if start < e <= end) for ids, ends in ((a, a_ends), (b, b_ends))))
            start = end
        links, j = [], 0
        for i, (x, end) in enumerate(zip(a, a_ends)):
            begin = end - len(a_bytes[i])
            while j and b_ends[j - 1] > begin:
                j -= 1
            while j < len(b) and b_ends[j] - len(b_bytes[j]) < end:
                if b_ends[j] > begin:
                    links.append((x, b[j]))
                j += 1
        found.append((len(a), len(b), ";".join(groups), links))
    return found


def test_alignment_equals_a_plain_comparison_of_byte_ranges(spark):
    rng = random.Random(9)
    parts = ["the", " of", " ", "  ", "\n", "é", "中", "😀", "'s", "123", "Zx", "%", "ung", " über", "\U0001faac"]
    texts = TEXTS + ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(600)]
    # the extra columns carry names that results use
    docs = spark.createDataFrame([(t, i, 1, "x") for i, t in enumerate(texts)], "text string, doc_id long, chunk int, links string").repartition(3)
    vocabulary = bpe.read_tokenizer(os.path.join(FOLDER, "byte_bpe_50k.json"))
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        rows = token_alignment.link_counts(token_alignment.align(docs, vocabulary, file.read())).collect()
    want = _plain(texts)
    times = collections.Counter(pair for _, _, _, links in want for pair in links)
    highest = collections.defaultdict(int)
    for (_, b), n in times.items():
        highest[b] = max(highest[b], n)
    assert sorted(r.id for r in rows) == list(range(len(texts)))
    for r in rows:
        n_a, n_b, groups, links = want[r.id]
        assert (r.n_a, r.n_b, r.groups) == (n_a, n_b, groups), texts[r.id]
        assert r.n_groups == (groups.count("|")) and r.n_links == len(links)
        assert r.count_sum == sum(times[p] for p in links)
        assert r.n_best == sum(times[p] == highest[p[1]] for p in links)


def test_an_empty_table_gives_no_rows(spark):
    vocabulary = bpe.read_tokenizer(os.path.join(FOLDER, "byte_bpe_50k.json"))
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        aligned = token_alignment.align(spark.createDataFrame([], "doc_id string, text string"), vocabulary, file.read())
    assert token_alignment.link_counts(aligned.withColumn("groups", F.lit(""))).count() == 0
