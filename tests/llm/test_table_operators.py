"""URL rules, mixing, shards and near-duplicates, against brute force on small invented rows."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from pitchlake.llm import hilbert, itq, mixing, queries, simhash, url_filter
from pitchlake.llm.components import connected_components


def _groups(nodes, linked):
    """Smallest member of each node's group."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in itertools.combinations(nodes, 2):
        if linked(a, b):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(50)]
    star = [(100, i) for i in range(101, 160)]
    links = spark.createDataFrame(chain + star + [(5, 5), (-3, 200)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 51)}, **{i: 100 for i in range(101, 160)}, 200: -3}
    assert connected_components(links.limit(0)).count() == 0


def test_url_verdicts_match_a_plain_search(spark):
    hosts = ["com", "example.com", "www.example.com", "WWW.Example.com", "a.b.net", "net", "xnet", "example.com:80", "", "org."]
    paths = ["", "/", "/en", "/en/", "/en/x/y", "/es/?q=/en/", "/fr/a#b", "/EN/", "//en/"]
    urls = [None, "", "no scheme.com/en/", *(f"http://{h}{p}" for h in hosts for p in paths)] * 2
    pages = spark.createDataFrame([(i // 2, u, "z") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(queries.URL_RULES + [("example.com", "/en/", "allow")], "host string, path string, verdict string")

    def judge(url):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in queries.URL_RULES if ("." + host).endswith("." + h) and path.startswith(p)]
        best = max(fits, default=(0, None, "allow"))
        return host, path, best[1], best[2]

    want = sorted(((i // 2, *judge(u)) for i, u in enumerate(urls)), key=repr)
    for few in (url_filter.BROADCAST_RULES, 1):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(url_filter, "BROADCAST_RULES", few)
            assert sorted(map(tuple, url_filter.judge_urls(pages, rules).collect()), key=repr) == want
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def _targets(spark, shares):
    return {dim: spark.createDataFrame(list(levels.items()), "level string, share double") for dim, levels in shares.items()}


def test_raked_weights_meet_every_target(spark):
    rng = random.Random(1)
    rows = [(s, lang, t, rng.randint(50, 900)) for s in "abc" for lang in ("en", "de") for t in ("x", "y")] + [("*", "en", "x", 10)]
    sums = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    targets = {"source": {"a": 0.5, "b": 0.3, "c": 0.2, "unseen": 0.5}, "lang": {"en": 0.4, "de": 0.6}, "topic": {"x": 0.5, "y": 0.5}}
    weights = {tuple(r[:3]): r.tokens * r.factor for r in mixing.rake(sums, _targets(spark, targets)).collect()}
    assert weights.keys() == {r[:3] for r in rows}
    total, other = sum(weights.values()), 10 / sum(r[3] for r in rows)
    for k, (dim, shares) in enumerate(targets.items()):
        scale = (1 - other) / 1.0 if dim == "source" else 1
        for level in shares.keys() - {"unseen"}:
            assert sum(w for key, w in weights.items() if key[k] == level) / total == pytest.approx(shares[level] * scale, abs=0.01)


def test_every_source_gets_its_tempered_weight(spark):
    rows = [(f"s{i}", lang, i * n) for i in range(1, 701) for lang, n in (("en", 2), ("de", 1))]
    sums = spark.createDataFrame(rows, "source string, lang string, tokens long")
    weights = {}
    for r in mixing.rake(sums, mixing.tempered_targets(sums)).collect():
        weights[r.source] = weights.get(r.source, 0) + r.tokens * r.factor
    total, due = sum(weights.values()), sum(i**0.7 for i in range(1, 701))
    assert all(weights[f"s{i}"] / total == pytest.approx(i**0.7 / due, rel=0.01) for i in range(1, 701))


def test_the_drawn_mix_follows_its_probabilities(spark):
    docs = spark.createDataFrame([(i, "some words " * 5, "big" if i % 10 else None, "en" if i % 3 else "de") for i in range(6000)]
                                 + [(None, None, None, None)], "doc_id long, text string, source string, lang string")
    dims = {"source": F.col("source"), "lang": F.col("lang")}
    sums = mixing.token_sums(docs, dims, mixing.estimated_tokens(F.col("text")))
    chances = mixing.sampling_probability(sums, _targets(spark, {"source": {"big": 1.0}, "lang": {"en": 0.5, "de": 0.5}}))
    rows = mixing.with_probability(docs, dims, chances)
    kept = rows.where(mixing.drawn(F.col("doc.doc_id"), F.col("probability"))).groupBy("doc.lang").count().collect()
    found = {r.lang: r["count"] for r in kept if r.lang}
    assert abs(sum(found.values()) - 3000) < 150 and abs(found["en"] - found["de"]) < 150
    assert queries.draw_balanced_mix(docs.limit(0)).count() == 0


def test_curve_visits_neighbours(spark):
    for dims in (2, 3):
        points = sorted(itertools.product(range(16), repeat=dims), key=lambda p: hilbert.curve_index(p, 4))
        assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(points, points[1:]))


@pytest.mark.parametrize("rows_per_group", [200_000, 7])
def test_shards_are_even_and_gapless(spark, rows_per_group, monkeypatch, tmp_path):
    monkeypatch.setattr(hilbert, "ROWS_PER_GROUP", rows_per_group)
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "é", None, ""]), rng.choice(["en", "en", "de", None]), rng.randint(0, 99), 1) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, shard int")
    shards = hilbert.assign_shards(docs, ["lang", "n_chars"], 24)
    found = shards.collect()
    assert sorted(r.doc_id for r in found) == list(range(500))
    sizes = [sorted(r.slot for r in found if r.shard == k) for k in range(24)]
    assert all(s == list(range(len(s))) for s in sizes) and {len(s) for s in sizes} == {20, 21}
    hilbert.write_shards(docs.drop("shard"), shards, str(tmp_path / "out"))
    spans = spark.read.parquet(str(tmp_path / "out")).groupBy("shard").agg(F.min("n_chars"), F.max("n_chars")).collect()
    assert np.mean([high - low for _, low, high in spans]) < 50  # of 99 without an order
    assert hilbert.assign_shards(docs.limit(0), ["lang", "n_chars"], 24).count() == 0


def _plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    if not words:
        return 0
    hashed = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(3)
    words = ["river", "Mill", "ÉTÉ", "stone", "quiet", "evening", "bridge", "low"]
    base = [[rng.choice(words) + str(rng.randint(0, 50)) for _ in range(150)] for _ in range(12)]
    texts = [None, "", "one", "ONE", "two words", *(" ".join(b) for b in base)]
    for b in base:
        for _ in range(6):
            copy = list(b)
            copy[rng.randrange(150)] = "changed"
            texts.append("\n".join(copy))
    texts += [texts[5]] * 5
    docs = spark.createDataFrame([(i + 10, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).withColumn("hex", simhash.as_hex(F.col("fingerprint"))).collect()}
    prints = {i + 10: _plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.hex for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    want = _groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r.component_id for i, r in found.items()} == want
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_links_connect_all_near_pairs(radius):
    rng = random.Random(radius)
    values = {rng.getrandbits(64) for _ in range(10)}
    for v in list(values):
        values |= {v ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(1, 5))) & (1 << 64) - 1 for _ in range(12)}
    want = _groups(sorted(values), lambda a, b: (a ^ b).bit_count() <= radius)
    links = {frozenset((a % 2**64, b % 2**64)) for a, b in simhash._linked(np.array(sorted(values), np.uint64), radius)}
    assert _groups(sorted(values), lambda a, b: frozenset((a, b)) in links) == want


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 64))
    near = np.repeat(base, 6, axis=0) + rng.normal(size=(240, 64)) * rng.uniform(0.02, 0.3, (240, 1))
    vectors = [v.astype(np.float32).tolist() for v in [*base, *near, *base[:5], *base[:5] * 3]]
    rows = [(i, v, i % 2 if i > 250 else 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [float("inf")] * 64, [1.0, None], [1.0, 2.0], [1.0, 2.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, vectors[0], None), (2001, vectors[0], None)]
    table = spark.createDataFrame([(*r, 9) for r in rows], "vec_id long, embedding array<float>, label int, code int")
    sound = {i: (np.array(v), lab) for i, v, lab in rows if lab is not None and v and None not in v and np.isfinite(v).all() and any(v)}

    def linked(a, b):
        (x, p), (y, q) = sound[a], sound[b]
        return p == q and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98

    pairs = [(a, b) for a, b in itertools.combinations(sound, 2) if linked(a, b)]
    found = {r.vec_id: r for r in itq.similar_vectors(table).collect()}
    assert set(found) == {r[0] for r in rows}
    n_links = sum(r.n_links for r in found.values())
    assert 0.98 * 2 * len(pairs) <= n_links <= 2 * len(pairs)
    want = {i: i for i in found} | _groups(list(sound), linked)
    assert np.mean([found[i].component_id == want[i] for i in found]) > 0.98
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert itq.similar_vectors(table.limit(0)).count() == 0


def test_codes_are_joined_without_the_driver(spark):
    codes = spark.range(300).selectExpr("id as node", "1 as label", "id % 100 as code")
    pairs = itq.near_codes(codes)
    assert "BroadcastHashJoin" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert pairs.count() == pairs.distinct().count() == 300 * 299 // 2  # they differ in the last piece only


def test_training_sample_is_the_smallest_hashes(spark, monkeypatch):
    monkeypatch.setattr(itq, "TRAINING_ROWS", 200)
    rows = spark.range(2000).selectExpr("id as node", "array(float(id)) as vector")
    expected = rows.orderBy(F.xxhash64("node")).limit(200).select("vector").collect()
    assert itq._training_sample(rows) == expected
    same_id = rows.withColumn("node", F.lit(7).cast("long"))
    assert len(itq._training_sample(same_id)) == 200


def test_pipeline_stages_keep_columns_and_filter(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir)
        assert kept.dtypes == docs.dtypes
        assert 0 < kept.count() < docs.count()
        assert stage(spark, docs.limit(0), data_dir).count() == 0
    good = labels.where("quality = 1").join(corpus_pipeline.apply_quality_model(spark, docs, data_dir), "doc_id").count()
    assert good > 0.95 * labels.where("quality = 1").count()
    nameless = docs.where("doc_id < 50").withColumn("doc_id", F.lit(None).cast("long"))
    assert corpus_pipeline.drop_near_duplicates(spark, nameless.union(nameless), data_dir).count() == nameless.select("text").distinct().count()


def test_pipeline_end_to_end(spark, data_dir):
    encoded = corpus_pipeline.run(spark, data_dir)
    assert encoded.where("n_tokens > 0").count() == encoded.count() > 100


def test_shards_of_billions_of_rows_are_even_and_without_gaps(spark):
    total, n = 3_000_000_001, 24
    edges = sorted({p for k in range(n + 1) for p in (-(-k * total // n) - 1, -(-k * total // n)) if 0 <= p < total})
    shard, slot = hilbert.shard_and_slot(F.col("p"), total, n)
    found = spark.createDataFrame([(p,) for p in edges], "p long").select("p", shard.alias("shard"), slot.alias("slot")).orderBy("p").collect()
    ends = {}
    for row in found:
        assert row.slot == 0 if row.shard not in ends else row.slot > 0
        ends[row.shard] = row.slot + 1
    assert sorted(ends) == list(range(n)) and sum(ends.values()) == total and max(ends.values()) - min(ends.values()) <= 1


def test_dates_and_times_are_dimensions(spark):
    rows = spark.range(40).selectExpr("id as doc_id", "cast(id as string) as text", "date_add(date'2024-01-01', cast(id as int)) as day", "timestamp_seconds(id) as at")
    found = hilbert.assign_shards(rows, ["day", "at"], 4).groupBy("shard").count().collect()
    assert sorted(r["count"] for r in found) == [10] * 4


def test_a_text_stays_when_its_id_repeats_with_another_text(spark):
    docs = spark.createDataFrame([(3, "one two three four"), (5, "one two three four"), (5, "something else entirely now"), (None, None), (None, "x y z"), (7, None)],
                                 "doc_id long, text string")
    kept = {(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()}
    assert {(3, "one two three four"), (5, "something else entirely now"), (None, "x y z")} <= kept and len(kept) == 4
