"""Shards, source mixes and URL rules against brute force."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm import mixing, sharding, urlrules
from ledgerlake.llm.permutation import Shuffle


def test_shuffle_is_one_to_one_and_can_be_undone(spark):
    for n in (1, 2, 3, 50, 1013):
        shuffle = Shuffle(spark, n, "key")
        rows = spark.range(n).select("id", shuffle.place(F.col("id")).alias("place")).select(
            "id", "place", shuffle.row(F.col("place")).alias("row")).collect()
        assert sorted(r.place for r in rows) == list(range(n)) and all(r.row == r.id for r in rows)


def test_shards_are_even_and_agree_between_runs(docs, no_docs):
    rows = sharding.shard(docs, 5).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.shard(docs.repartition(7), 5).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in rows} == {(r.doc_id, r.shard, r.slot) for r in again}
    assert sharding.shard(no_docs, 5).count() == 0


def test_repeated_and_null_keys_have_slots_of_their_own(spark):
    table = spark.createDataFrame([(None, "a"), (None, "b"), (1, "c"), (1, "c"), (2, "d")], "doc_id long, text string")
    rows = sharding.shard(table, 2).collect()
    assert len({(r.shard, r.slot) for r in rows}) == 5


def test_mix_comes_near_its_targets(spark, no_docs):
    sizes = {"a": 400, "b": 90, "c": 900, None: 30}
    rows = [(i, "w " * (1 + i % 5), s) for s, n in sizes.items() for i in range(n)]
    rows = [(i, t, s) for i, (_, t, s) in enumerate(rows)] + [(9999, None, "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, targets, full = defaultdict(int), {}, {}
    for r in mixing.mix(table, [5, 2, 1]).collect():
        taken[r.source] += r["size"] * r.repeats
        targets[r.source], full[r.source] = r.target, r.source_size
        assert 0 <= r.repeats <= 3
    assert all(abs(taken[s] - targets[s]) <= 5 for s in sizes)
    assert abs(sum(targets.values()) - sum(full.values())) < 1e-6
    held = [s for s in sizes if targets[s] < 3 * full[s] - 1e-6]
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    assert len({round(targets[s] / weights[s], 6) for s in held}) == 1
    assert mixing.mix(no_docs, [5, 2, 1]).count() == 0


def test_mix_keeps_documents_without_an_id(spark):
    rows = [(None, "one two", "a"), (None, "three four", "a"), (1, "five six", "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(r.text for r in corpus_pipeline.mix_sources(spark, table, "").collect()) == sorted(r[1] for r in rows)


def test_longest_rule_wins(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("www.example.com", "/en/x/", "block"), ("net", "/es/", "block")]
    hosts = ["example.com", "WWW.example.com", "a.www.example.com", "badexample.com", "com", "x.net", "net", "example.com:80"]
    urls = [f"https://{h}{p}" for h in hosts for p in ("", "/", "/en/1?q=/es/", "/en/x/2", "/es/#top", "?/en/")]
    urls += [None, "", "no scheme/en/", "://", "https://"] + ["https://www.example.com/en/same"] * 60
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, row string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    for r in urlrules.apply_rules(pages, table).collect():
        found = re.search(r"://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fitting = [x for x in rules if (host == x[0] or host.endswith("." + x[0])) and path.startswith(x[1])]
        best = max(fitting, key=lambda x: len(x[0] + x[1]), default=None)
        assert (r.host, r.path, r.rule, r.verdict, r.row) == (
            host, path, best and best[0] + best[1], best[2] if best else "allow", "kept")
    assert urlrules.apply_rules(pages.limit(0), table).count() == 0
