"""Corpus operators against plain Python versions on small tables built here."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starhouse.llm import (bpe, line_quality, mixing, ngram_join, page_text, queries, repeated_text, shards,
                           toxicity, url_rules, vector_links)
from starhouse.operators import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, row string"
WORDS = "river stone, cloud Light paper garden. music winter Ocean silver é日本 || #tag".split()
SPACE = r"[^\x20\x09-\x0D]+"


def _prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return "".join(f"{WORDS[rng.integers(len(WORDS))]}{rng.integers(90)}{' ' if rng.random() > .1 else chr(10)}"
                   for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, repeats inside a text, and odd rows."""
    base = _prose(1, 300)
    other = _prose(2, 200)
    return [(1, base), (2, base), (3, base.replace("river", "brook", 1)), (4, base.upper()), (5, other),
            (6, other + " " + base[:700]), (6, other), (7, None), (8, ""), (9, " \n\t "), (10, "one"), (11, "One"),
            (12, "a b"), (None, "one"), (13, "ab" * 700), (14, "x" * 401), (15, _prose(3, 40) * 12),
            (16, _prose(4, 4000)), (16, _prose(4, 4000)), (17, "<|endoftext|> it's  two  spaces\r\n")]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if (i or 0) % 5 == 0 else "en", None if i == 7 else f"s{(i or 0) % 3}", None, 1, "x")
            for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _groups(n: int, links) -> list[int]:
    label = list(range(n))
    for a, b in links:
        old, new = max(label[a], label[b]), min(label[a], label[b])
        label = [new if x == old else x for x in label]
    return label


def _smallest(ids: list, label: list[int]) -> list:
    lowest = {}
    for i, g in zip(ids, label):
        if i is not None:
            lowest[g] = min(lowest.get(g, i), i)
    return [lowest.get(g) for g in label]


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_ngram_groups_equal_brute_force(documents, texts, width, percent):
    sets = []
    for _, text in texts:
        words = re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))})
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = Counter(zip([i for i, _ in texts], map(len, sets), _smallest([i for i, _ in texts], _groups(len(sets), links))))
    got = ngram_join.ngram_groups(documents, width, percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want


def test_large_candidate_groups_are_compared_in_pairs_of_tiles(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE", 2_000)
    base = _prose(5, 200).split()
    rows = [(i, " ".join(base[:i] + [f"changed{i}"] + base[i + 1:])) for i in range(60)]
    got = ngram_join.ngram_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert {r.component_id for r in got} == {0}


def test_sets_sharing_a_key_are_linked_across_partitions(spark):
    docs = spark.createDataFrame([(i, i % 40 + 100, [7, 1000 + i % 3] if i < 60 else [i]) for i in range(90)]
                                 + [(90, None, []), (None, 500, [7])], "doc_id long, set_id long, keys array<long>")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        links = {tuple(r) for r in ngram_join._candidate_links(docs).collect()}
    finally:
        spark.conf.unset(coalesce)
    reached, before = {100}, 0
    while len(reached) > before:
        before = len(reached)
        reached |= {x for link in links if reached & set(link) for x in link}
    assert reached == {*range(100, 140), 500}


def test_one_document_of_each_group_stays(documents, texts):
    kept = [r.doc_id for r in ngram_join.keep_one_per_group(documents, 5, 80).collect()]
    assert {1, 5, 7, 8, 9, 12, 13, 14, 15, 16, 17} <= set(kept) and not {2, 3} & set(kept)
    assert kept.count(16) == 1


def test_different_texts_with_one_id_or_none_all_stay(spark):
    texts = [_prose(400 + i, 60) for i in range(9)]
    rows = [(None, t) for t in texts[:4]] + [(7, t) for t in texts[4:7]] + [(None, texts[7]), (8, texts[7])]
    rows += [(None, texts[8])] * 3 + [(None, texts[0] + " "), (None, None), (None, None), (None, "")]
    got = ngram_join.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()
    kept = Counter((r.doc_id, (r.text or "").strip()) for r in got)
    assert kept == Counter([(None, t.strip()) for t in texts[:4]] + [(7, t.strip()) for t in texts[4:7]]
                           + [(8, texts[7].strip()), (None, texts[8].strip())] + [(None, "")] * 3)


def test_repeated_text_equals_brute_force(documents, texts):
    length, seen = 400, Counter()
    raw = [(t or "").encode() for _, t in texts]
    for data in raw:
        seen.update(data[i:i + length] for i in range(len(data) - length + 1))
    want = Counter()
    for (doc_id, _), data in zip(texts, raw):
        covered = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if seen[data[i:i + length]] > 1:
                covered[i:i + length] = True
        spans = int((np.diff(np.append(0, covered.astype(int))) == 1).sum())
        want[doc_id, len(data), int(covered.sum()), spans,
             hashlib.sha256(np.frombuffer(data, np.uint8)[~covered].tobytes()).hexdigest()] += 1
    got = repeated_text.remove_repeated_text(documents).withColumn("digest", F.sha2("kept", 256)).collect()
    assert Counter((r.row.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.digest) for r in got) == want


def test_cleaned_texts_are_returned_beside_their_digest(spark, tmp_path):
    shared = "é" * 250
    rows = [(1, "a" + shared + "b"), (2, shared + "c"), (3, None), (4, "Only here")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_removed, r.text) for r in queries.repeated_text_removed(spark, str(tmp_path)).collect()}
    assert got == {1: (500, "ab"), 2: (500, "c"), 3: (0, ""), 4: (0, "Only here")}


def test_pipeline_cuts_shared_passages_of_over_fifty_words(spark):
    def words(seed, n, size):
        return ["".join(x) for x in np.random.default_rng(seed).choice(list("abcdefghijklmnopqrsté"), (n, size))]
    rows, want = [], {}
    for k, (n, size) in enumerate([(51, 5), (51, 1), (50, 9), (120, 3)]):
        shared = words(k, n, size)
        for i in (2 * k, 2 * k + 1):
            before, after = words(100 + i, 30, 6), words(200 + i, 30, 6)
            rows.append((i, " ".join(before + shared + after)))
            want[i] = " ".join(before + (shared if n <= 50 else []) + after)
    rows += [(20, " ".join(words(50, 60, 4))), (21, "\n".join(words(50, 60, 4))), (22, None), (23, "")]
    got = corpus_pipeline.cut_repeated_text(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id: r.text for r in got.collect()} == want | {22: "", 23: ""}


def test_index_split_into_tiles_finds_the_same(spark, monkeypatch):
    shared = _prose(6, 100)[:600]
    rows = spark.createDataFrame([(i, _prose(100 + i, 30) + shared + _prose(200 + i, 30)) for i in range(40)],
                                 "doc_id long, text string")
    whole = {r.row.doc_id: r.n_removed for r in repeated_text.remove_repeated_text(rows).collect()}
    monkeypatch.setattr(repeated_text, "TILE", 6_000)
    assert {r.row.doc_id: r.n_removed for r in repeated_text.remove_repeated_text(rows).collect()} == whole
    assert min(whole.values()) >= 600


def test_tokens_equal_the_tokenizers_library(documents, texts):
    tokenizers = pytest.importorskip("tokenizers")
    public = tokenizers.Tokenizer.from_file(bpe.default_tokenizer_path())
    want = Counter((i, np.array(public.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes(), t or "")
                   for i, t in texts)
    got = bpe.decode_tokens(bpe.encode_texts(documents)).collect()
    assert Counter((r.doc_id, bytes(r.token_ids), r.text) for r in got) == want
    assert all(r.n_tokens == len(r.token_ids) // 4 for r in got)


def test_encoder_keeps_no_words_after_a_task():
    with open(bpe.default_tokenizer_path(), encoding="utf-8") as file:
        pairs = bpe.BytePairs(file.read())
    frames = iter([pd.DataFrame({"doc_id": [1, 2], "text": ["some words", None]})])
    assert pd.concat(bpe.encode_frames(pairs, frames))["n_tokens"].gt(0).tolist() == [True, False]
    assert not pairs.cache


def test_long_and_short_words_merge_alike():
    with open(bpe.default_tokenizer_path(), encoding="utf-8") as file:
        pairs = bpe.BytePairs(file.read())
    words = [w.encode() for w in ("ab", "hello", "aaaaaaaaa", " interesting", "日本語", "zzzyx" * 12)]
    for word in words:
        assert pairs.merge_many([word]) == [pairs.merge_one(word)]


def test_mix_meets_its_targets(spark):
    rows = [(i, " ".join(["word"] * (1 + i % 40)), "en", f"s{i % 7 if i % 2 else 0}", 1, 1, "x") for i in range(3000)]
    rows += [(None, None, None, None, None, None, None), (5, "", "en", "s1", 0, 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(docs).toPandas()
    assert len(mixed) == len(rows) and (mixed["copies"] <= 2).all()
    sizes = mixed.groupby("source")["size"].sum()
    weights = dict(zip(sorted(sizes.index), [5, 2, 1] * 3))
    level = 1.5 * sizes.sum() / sum(weights.values())
    for _ in sizes:  # sources at their limit leave the rest to the others
        full = {s for s in weights if weights[s] * level >= 2 * sizes[s]}
        level = (1.5 * sizes.sum() - sum(2 * sizes[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
    for source, group in mixed.groupby("source"):
        target = min(2 * sizes[source], weights[source] * level)
        assert group["target"].iloc[0] == pytest.approx(target)
        assert (group["size"] * group["copies"]).sum() == pytest.approx(target, abs=20)
    again = mixing.mix_sources(docs.repartition(5)).toPandas()
    assert sorted(zip(mixed["doc_id"].fillna(-1), mixed["copies"])) == sorted(zip(again["doc_id"].fillna(-1), again["copies"]))
    assert mixing.mixed_rows(docs).count() == mixed["copies"].sum()


def test_toxicity_is_learnt_from_positive_and_unlabelled_texts(spark):
    # The insults and their labels are made up for this test.
    rng = np.random.default_rng(7)
    toxic = rng.random(1200) < 0.2
    rows = [(i, _prose(i, 40) + (" you Idiot!" if t else "")) for i, t in enumerate(toxic.tolist())]
    rows += [(None, None), (5000, ""), (5001, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic.tolist()) if i % 2] + [(None, 1), (9, None)],
                                   "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()}
    right = [(scores[i] >= 0.5) == t for i, t in enumerate(toxic.tolist()) if i % 2 == 0]
    assert np.mean(right) > 0.98 and 0 <= scores[5000] < 0.5 and scores[5000] == scores[5001]
    untrained = toxicity.train_toxicity(docs, labels.where("toxic = 0"))
    assert toxicity.score_toxicity(docs, untrained).agg(F.max("toxicity")).first()[0] < 0.5


def test_shards_are_equal_gapless_and_stable(documents, texts, spark):
    big = spark.range(5000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"), F.lit(9).alias("shard"))
    for rows in (documents, big):
        got = shards.shuffle_into_shards(rows, 8, seed=3).toPandas()
        counts = got.groupby("shard")["slot"]
        assert len(got) == rows.count() and counts.size().max() - counts.size().reindex(range(8), fill_value=0).min() <= 1
        assert all(sorted(slots) == list(range(len(slots))) for _, slots in counts)
        again = shards.shuffle_into_shards(rows.repartition(3), 8, seed=3).toPandas()
        assert Counter(zip(got["doc_id"].fillna(-1), got["shard"])) == Counter(zip(again["doc_id"].fillna(-1), again["shard"]))
    assert abs(np.corrcoef(got["doc_id"], got["shard"])[0, 1]) < 0.05
    assert abs(np.corrcoef(got["doc_id"], got["slot"])[0, 1]) < 0.05


def test_equal_rows_meet_the_target_and_reach_all_shards(spark):
    rows = spark.range(900).select(F.lit(1).alias("doc_id"), F.lit("ten words " * 5).alias("text"), F.lit("a").alias("source"))
    others = spark.range(500).select("id", F.concat(F.lit("five words in a "), "id"), F.lit("b"))
    docs = rows.union(others)
    for source in mixing.mix_sources(docs).groupBy("source").agg(
            F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect():
        assert source.taken == pytest.approx(source.target, rel=0.01)
    for table in (rows, docs):
        got = shards.shuffle_into_shards(table, 8).where("doc_id = 1 and source = 'a'").toPandas()
        assert got.groupby("shard").size().reindex(range(8), fill_value=0).min() > 60


def test_columns_named_like_helpers_come_through(spark):
    names = ["_id", "epochs", "_part", "_key", "_draw", "row", "bucketf", "slot.x", "size"]
    rows = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"), F.lit("s").alias("source"),
                                  *((F.col("id") + i).alias(n) for i, n in enumerate(names)))
    for got in (shards.shuffle_into_shards(rows), mixing.mix_sources(rows), mixing.mixed_rows(rows)):
        kept = [n for n in names if n != "size" or "copies" not in got.columns]
        values = got.select("doc_id", *(F.col(f"`{n}`") for n in kept)).collect()
        assert len(values) >= 40 and all(r[i + 1] == r.doc_id + names.index(n) for r in values for i, n in enumerate(kept))


def test_exchange_counts_have_exact_sums():
    for rows in ([5, 0, 17, 40], [3], [0, 0], [500_000, 3 * 10**12, 7]):
        sent = shards.exchange_counts(np.array(rows), 8, 1)
        assert sent.sum(axis=1).tolist() == rows and np.ptp(sent.sum(axis=0)) <= 1


@pytest.mark.parametrize("good,bad,n", [(6, 9, 5), (400, 30, 100), (3 * 10**8, 10**8, 1000)])
def test_draws_follow_the_hypergeometric_distribution(good, bad, n):
    rng = np.random.default_rng(2)
    own = np.array([shards.draw_without_replacement(rng, good, bad, n) for _ in range(4000)])
    public = rng.hypergeometric(good, bad, n, 4000)
    assert abs(own.mean() - public.mean()) < 5 * public.std() / 4000**.5 * 2**.5
    assert own.std() == pytest.approx(public.std(), rel=0.08)


def test_quality_counts_equal_brute_force(documents, texts):
    want = Counter()
    for doc_id, text in texts:
        words = re.findall(SPACE, text or "")
        lines = [x for x in (text or "").split("\n") if re.search(SPACE, x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        again, times = set(), Counter(windows)
        for i, w in enumerate(windows):
            if times[w] > 1:
                again.update(range(i, i + 8))
        want[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
             len(lines) - len(set(lines)), len(again), len(words) < 20 or 100 * len(again) > 30 * len(words)] += 1
    got = line_quality.judge_documents(documents).collect()
    assert Counter(tuple(r)[:7] for r in got) == want
    assert all(r.kept != r.base_failed for r in got)


def test_documents_made_of_a_hosts_common_lines_are_rejected(spark):
    common = "\n".join(_prose(k, 12).replace("\n", " ") for k in range(4))
    rows = [(i, f"{common}\n" + _prose(50 + i, 100 if i % 10 else 3), "site") for i in range(80)]
    rows += [(100 + i, _prose(300 + i, 60), "other") for i in range(5)]
    got = {r.doc_id: r.kept for r in line_quality.judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [i for i, kept in got.items() if not kept] == sorted(range(0, 80, 10), key=list(got).index)


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_common_lines_leave_the_texts_of_a_large_host(spark, broadcast):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    menu = "Home  News Contact"
    rows = [(i, f"{menu if i % 2 else menu.upper()}\n\nown {_prose(i, 30)}" if i < 11 else _prose(i, 30), "big")
            for i in range(200)]
    rows += [(200 + i, f"{menu}\n{_prose(200 + i, 30)}", "small") for i in range(10)] + [(300, None, "big")]
    got = line_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    try:
        assert {r.doc_id: r.text for r in got.collect()} == {
            i: t.split("\n", 1)[1] if i < 11 else t for i, t, _ in rows}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_url_rules_take_the_longest_fit(spark):
    urls = {"https://a.example.org/es/1": "example.org/es/", "http://EXAMPLE.org/en/12?x=/es/": "example.org/en/1",
            "https://example.org/en/2#top": "org/", "https://notexample.org/es/": "org/", "http://x.com/de/": "com/de/",
            "http://x.com/fr/a": "com/fr/", "http://x.com/it/": None, "http://com.net/fr/": None, "x.org/es/": None,
            "": None, None: None, "http://org": None, "https://shop.cheap-pills.example.com/en/": None}
    pages = spark.createDataFrame(list(enumerate(urls)) * 2, "page_id long, url string")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    listed = url_rules.listed_sites(pages)
    got = url_rules.judge_urls(pages, rules, listed).collect()
    verdicts = {h + p: v for h, p, v in url_rules.RULES}
    assert len(got) == 2 * len(urls)
    for r in got:
        url = list(urls)[r.page_id]
        blocked = "block" if "pills" in (url or "") else "allow"
        assert (r.rule, r.verdict) == (urls[url], verdicts.get(urls[url], blocked)), url
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        assert (r.host, r.path) == ((found[1].lower(), found[2]) if found else ("", ""))
    none = url_rules.judge_urls(pages, rules.limit(0), listed.limit(0))
    assert {r.verdict for r in none.collect()} == {"allow"}


def test_sites_with_blocked_words_are_listed_from_the_pages(spark):
    # The addresses are made up for this test.
    sites = {"http://m.casino-win.example.net/en/1": "casino-win.example.net", "http://FREE-BETS.example.net": "free-bets.example.net",
             "http://a.ads.b.net/x": "ads.b.net", "http://poker.x.spam-farm.example.com/": "spam-farm.example.com",
             "http://essex.example.net/casino": None, "http://alphabets.example.net/": None, "casino": None, None: None}
    pages = spark.createDataFrame(list(enumerate(sites)) + [(90, "http://casino-win.example.net/it")], "page_id long, url string")
    listed = url_rules.listed_sites(pages)
    assert Counter(r.host for r in listed.collect()) == Counter(s for s in sites.values() if s)
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    blocked = {r.page_id for r in url_rules.judge_urls(pages, rules, listed).collect() if r.verdict == "block"}
    assert blocked == {0, 1, 2, 3, 90}


@pytest.mark.parametrize("tile", [2_000, 7])
def test_vector_groups_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_links, "TILE", tile)
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(6, 40))
    rows = [(i, (centres[i % 6] + rng.normal(size=40) * rng.choice([0.1, 0.3])).astype("float32").tolist(), i % 2)
            for i in range(90)]
    rows += [(200, rows[3][1], 1), (201, rows[3][1], None), (202, None, 1), (203, [0.0] * 40, 1), (None, rows[5][1], 1),
             (204, [float("nan")] * 40, 1), (205, [None] * 40, 1), (206, [1.0, 2.0], 1), (3, rows[3][1], 1)]
    fit = [v is not None and None not in v and label is not None and np.isfinite(v).all() and np.any(v) for _, v, label in rows]
    unit = [np.array(v) / np.linalg.norm(v) if ok else None for (_, v, _), ok in zip(rows, fit)]
    links = [(a, b) for a in range(len(rows)) for b in range(a) if fit[a] and fit[b] and rows[a][2] == rows[b][2]
             and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.93]
    times = Counter(x for pair in links for x in pair)
    want = Counter(zip([r[0] for r in rows], [times[i] for i in range(len(rows))],
                       _smallest([r[0] for r in rows], _groups(len(rows), links))))
    got = vector_links.vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert Counter((r.vec_id, r.n_links, r.component_id) for r in got.collect()) == want


def test_main_text_leaves_out_everything_around_the_article():
    page = """<!doctype html><html><head><title>T</title><script>var a = "</p>";</script></head>
        <body class="has-sidebar"><header>Site</header><div id="main-menu"><a href=/>Home</a></div>
        <div class=wrap><div class="content"><h1>A &amp; B</h1><p>One, <b>two<br>three&nbsp;
        <p>Four &#233;<ul><li>first<li>second</ul><div class="ad">Buy</div>tail &lt;tag></div>
        <div class="sidebar">x, y, z, and, much, more</div></div><div class="comments"><p>I, disagree, a, lot</div>
        <form><p>Name, please</form><footer>&copy; us</footer></body></html>"""
    assert page_text.main_text(page) == "A & B\n\nOne, two three\n\nFour é\n\nfirst\n\nsecond\n\ntail <tag>"
    for nothing in (None, "", "<html><nav>menu</nav></html>", "<!-- <p>x</p>", "<script>p"):
        assert page_text.main_text(nothing) == ""
    assert page_text.main_text("plain < text") == "plain < text"


def test_links_and_further_articles_belong_to_the_main_text():
    menu = "<ul>" + "".join(f"<li><a href=/{i}>Topic {i}</a>" for i in range(5)) + "</ul>"
    sources = menu.replace("Topic", "Source")
    listed = "\n\n".join(f"Source {i}" for i in range(5))
    text = "<p>Some words, then more, and an end.</p>"
    plain = "Some words, then more, and an end."
    cases = {
        f"<body>{menu}<article>{text}{sources}</article>{menu}": f"{plain}\n\n{listed}",
        f"<body><div>{menu}</div><div class=content>{menu}{text}{sources}</div>": f"{plain}\n\n{listed}",
        f"<body>{menu}<article><a href=/x>The whole story</a></article>": "The whole story",
        f"<body>{menu}<article>{text}</article><article><p>Second, part.</article><p>aside": f"{plain}\n\nSecond, part.",
        f"<body>{menu}{text}{menu}": plain,
        f"<body><main>{menu}<section>{text}{text}</section></main>": f"{plain}\n\n{plain}",
    }
    for page, expected in cases.items():
        assert page_text.main_text(page) == expected, page


def test_components_of_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 200) if i % 50 != 49] + [(7, 7), (None, 3)], "u long, v long")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {i: i // 50 * 50 for i in range(200)}


def test_empty_tables_stay_empty(spark, empty):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    for result in (ngram_join.ngram_groups(empty), ngram_join.keep_one_per_group(empty), bpe.encode_texts(empty),
                   repeated_text.remove_repeated_text(empty), mixing.mix_sources(empty), mixing.mixed_rows(empty),
                   shards.shuffle_into_shards(empty), line_quality.judge_documents(empty),
                   page_text.extract_main_text(pages), url_rules.judge_urls(pages, rules, rules.select("host", "path")),
                   vector_links.vector_groups(vectors),
                   toxicity.score_toxicity(empty, toxicity.train_toxicity(empty, empty.selectExpr("doc_id", "1 toxic")))):
        assert result.count() == 0
