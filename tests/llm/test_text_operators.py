"""Token encoding, line rules, quality model and page texts, against plain versions of the same rules."""

import collections
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchlake.llm import bpe, html_text, line_rules, quality_model, queries, token_shards

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "it's  we'll\n\n x", "%'s !'re", "tab\tand\x0bmore\x1c", "é中 　  ö", "<|endoftext|>a <|endoftext|>",
    "x y z q r " * 5, "word " * 30_000, "a.\n\na.\nHome | News | About\nAll rights reserved.", "\U0001f600" * 3,
]


def _random_texts(n, seed=5):
    rng = random.Random(seed)
    pool = [*map(chr, range(1, 256)), " ", " ", "\n", "'", "s", "the", " of", " ", "中", "%%"]
    return ["".join(rng.choice(pool) for _ in range(rng.randint(0, 40))) for _ in range(n)]


def _texts(spark, texts):
    # the extra columns carry the names that results use
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids int, found string")


def test_ids_equal_the_tokenizer_library_and_decode_to_the_text(spark):
    texts = ODD_TEXTS + _random_texts(800)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary, library = bpe.read_tokenizer(path), Tokenizer.from_file(path)
    ids = _texts(spark, texts).select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("packed"))
    rows = ids.select("*", bpe.decode(F.col("packed"), vocabulary).alias("back")).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row.packed, "<u4").tolist() == want, text
        assert row.back == text


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    at = collections.defaultdict(list)
    for i in range(len(words) - 4):
        at[tuple(words[i:i + 5])].append(i)
    repeated = {j for starts in at.values() if len(starts) > 1 for i in starts for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_line_rule_counts_match_a_plain_count(spark):
    texts = ODD_TEXTS + _random_texts(800, seed=6)
    found = _texts(spark, texts).select("doc_id", line_rules.clean_lines(F.col("text")).alias("r")).select("doc_id", "r.*").collect()
    for row in found:
        assert tuple(row[2:7]) == _counts(texts[row.doc_id]), texts[row.doc_id]


def test_lines_that_are_not_prose_are_removed_and_decide(spark):
    prose = "The evening was quiet and the river ran slowly past the old mill."
    more = "Two children threw pebbles from the bridge until it was dark."
    texts = [f"{prose}\nHome | News | About\n{more}\nAll Rights Reserved.\nNext", f"{'$$$ ### %%% ' * 30}\n{prose}", prose]
    found = F.col("found")
    rows = (_texts(spark, texts).select("doc_id", line_rules.clean_lines(F.col("text")).alias("found"), "text")
            .select("doc_id", line_rules.cleaned(F.col("text"), found).alias("clean_text"), line_rules.kept(found).alias("kept")).orderBy("doc_id").collect())
    assert [r.kept for r in rows] == [True, False, True]
    assert rows[0].clean_text == f"{prose}\n{more}"


def test_quality_model_holds_on_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    rows = queries.quality_scores(spark, data_dir).join(labels, "doc_id").where("held_out").collect()
    right = {q: np.mean([r.predicted == q for r in rows if r.quality == q]) for q in (0, 1)}
    assert right[1] > 0.95 and right[0] > 0.85, right


def test_quality_model_without_examples_and_with_odd_texts(spark):
    docs = _texts(spark, ODD_TEXTS)
    model = quality_model.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    scores = [r[0] for r in docs.select(quality_model.score(F.col("text"), model)).collect()]
    assert len(scores) == len(ODD_TEXTS) and all(abs(s - 0.9) < 1e-9 for s in scores)


@pytest.mark.parametrize("html, text", [
    ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>a<p>b", "a\n\nb"), ("a<br>b", "a\nb"),
    ("<title>t</title><script>x</script><p>a <b>b</b>  c", "a b c"),
    ("<div style='display: none'>x</div><div hidden>y</div>z", "z"),
    ("<ul><li>one<li>two<ol><li>x<li>y</ol></ul>", "- one\n- two\n  1. x\n  2. y"),
    ("<table><tr><th>Name<th>Goals<tr><td>Bo<td>12<tr><td>Christina<td>3</table>", "Name       Goals\nBo         12\nChristina  3"),
    ("<pre>a\n  b</pre>", "a\n  b"), ("<b>" * 5000 + "deep", "deep"), ("<p>open <i", "open"),
])
def test_page_layout(html, text):
    assert html_text.page_text(html) == text


def test_sequences_hold_every_token_once_in_a_reproducible_order(spark, tmp_path):
    texts = [t for t in ODD_TEXTS if t is None or len(t) < 1000] * 20
    vocabulary, end = queries.tokenizer(), queries.END_OF_TEXT
    ordered = token_shards.training_order(_texts(spark, texts).repartition(3), vocabulary, end, length=16, per_shard=10, key=7)
    listing = token_shards.write_shards(ordered, str(tmp_path / "shards")).collect()
    rows = sorted(ordered.collect(), key=lambda r: r.slot)
    assert [r.slot for r in rows] == list(range(len(rows))) and all(r.shard == r.slot // 10 for r in rows)
    assert sum(r.sequences for r in listing) == len(rows) and all(r.first_slot == 10 * r.shard for r in listing)
    for start in (0, 7, 10, len(rows) - 1):
        read = [ids.tobytes() for ids in token_shards.read_sequences(str(tmp_path / "shards"), 16, 10, start)]
        assert read == [bytes(r.ids) for r in rows[start:]]
    tokens = collections.Counter(np.concatenate([np.frombuffer(r.ids, "<u2") for r in rows]).tolist())
    encoder = bpe.encoder(vocabulary)
    want = collections.Counter(i for t in texts for i in np.frombuffer(encoder.encode((t or "").encode()), "<u4").tolist())
    tokens.pop(end), want.pop(end)
    assert tokens == want


def test_training_sequences_are_what_the_written_shards_hold(spark, data_dir, monkeypatch, tmp_path):
    monkeypatch.setattr(queries, "work_dir", lambda _, name: f"file:{tmp_path}/{name}")
    rows = queries.training_sequences(spark, data_dir).collect()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert rows == token_shards.training_order(docs, queries.tokenizer(), queries.END_OF_TEXT).collect() != []
    read = [ids.tobytes() for ids in token_shards.read_sequences(f"{tmp_path}/token-shards", 1024, 8192)]
    assert read == [bytes(r.ids) for r in rows]
    assert token_shards.shard_rows(spark, str(tmp_path), 0).count() == 0


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}


def test_shards_are_written_in_passes_that_leave_no_shuffle_files(spark, tmp_path, monkeypatch):
    texts = [t for t in ODD_TEXTS if t is None or len(t) < 1000] * 20
    args = _texts(spark, texts), queries.tokenizer(), queries.END_OF_TEXT
    write, before = token_shards.write_shards, []

    def write_pass(ordered, folder):
        before.append(_shuffle_files(spark))
        return write(ordered, folder)

    monkeypatch.setattr(token_shards, "write_shards", write_pass)
    folder = str(tmp_path / "shards")
    n_shards = token_shards.write_training_order(*args, folder, length=16, per_shard=10, key=7)
    deadline = time.monotonic() + 30
    while not _shuffle_files(spark) <= before[0] and time.monotonic() < deadline:
        time.sleep(0.1)  # Spark removes them in the background
    assert len(before) == token_shards.PASSES and _shuffle_files(spark) <= before[0]
    rows = token_shards.training_order(*args, length=16, per_shard=10, key=7).collect()
    assert rows == token_shards.shard_rows(spark, folder, n_shards, length=16, per_shard=10).collect()
    assert n_shards == rows[-1].shard + 1 > token_shards.PASSES
    assert token_shards.write_training_order(args[0].limit(0), *args[1:], folder) == 0


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1000, 4097])
def test_slots_are_a_permutation(size):
    slots = token_shards.permute(np.arange(size), size, key=3)
    assert sorted(slots.tolist()) == list(range(size))


def test_a_word_of_a_megabyte_is_encoded_like_any_other():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, library = bpe.encoder(bpe.read_tokenizer(path)), Tokenizer.from_file(path)
    rng = random.Random(4)
    for word in ("".join(rng.choices("etaoinshr", k=1_000_000)), "ab" * 5000, "a" * 9999, "!" * 301):
        assert np.frombuffer(encoder.encode(word.encode()), "<u4").tolist() == library.encode(word, add_special_tokens=False).ids


def test_hidden_parts_of_deeply_nested_pages_stay_hidden():
    page = "<p>one" + "<font>" * 400 + "<script>no()</script>two<b style='display:none'>no <i>no</i></b><div>three</div>" + "</font>" * 400 + "<p>four"
    assert [line for line in html_text.page_text(page).split("\n") if line] == ["onetwo", "three", "four"]
    assert html_text.page_text("<font><div>" * 50_000 + "end").split() == ["end"]
