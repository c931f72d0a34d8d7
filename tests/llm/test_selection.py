"""Manifests, resampling and SimHash classes against plain versions; all texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from inkflow.llm.importance import feature_buckets, resample
from inkflow.llm.merkle import merkle_manifest
from inkflow.llm.ranking import sorted_ranks
from inkflow.llm.simhash import choose_split, near_links, sides, simhash, simhash_classes

#: The last three columns have names that the operators use themselves.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, rank string, print string, leaf string"


def line(rng, words):
    return " ".join(rng.choice("Stone River cloud paper LIGHT north wintér garden copper 42".split()) + str(rng.randrange(30)) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Sources of 1 to 700 documents, near copies, nulls, repeated rows and one very long text."""
    rng = random.Random(11)
    rows = []
    for source, count in (("b", 700), (None, 40), ("a", 1), ("é", 17), ("", 16), *((f"s{k}", 2) for k in range(20))):
        for _ in range(count):
            text = rng.choice(rows)[1] if rows and rng.random() < 0.3 else line(rng, rng.choice((0, 1, 2, 3, 25, 60)))
            if text and rng.random() < 0.3:
                text += " end"
            rows.append((len(rows) * 7 % 1009, text, rng.choice(("en", None)), source, len(text or ""), "x", "y", "z"))
    rows += [(2000, None, None, "b", None, None, None, None), (2001, line(rng, 30_000), "en", "b", 5, None, None, None)]
    rows += [rows[5], rows[5], (None, "no id", None, "b", 5, None, None, None)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row, text):
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, fanout):
    """The root and, per node, its siblings as (left, right) on each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k : k + fanout] for k in range(0, len(nodes), fanout)]
        for path, k in zip(paths, at):
            run = runs[k // fanout]
            path.append((run[: k % fanout], run[k % fanout + 1 :]))
        at, nodes = [k // fanout for k in at], [digest(*run) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("fanout, levels", [(16, 3), (16, 1), (2, 2), (3, 1)])
def test_every_document_is_proven_by_its_siblings(documents, fanout, levels):
    copied = documents.withColumn("copy", F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text")))
    trees = defaultdict(list)
    for row in copied.collect():
        trees[row["source"]].append((row["doc_id"] if row["doc_id"] is not None else -1, leaf_of(row, row["text"]), leaf_of(row, row["copy"])))
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    grown = [climb([leaf for _, leaf, _ in sorted(trees[name])], fanout) for name in names]
    root, upper = climb([subroot for subroot, _ in grown], fanout)
    expected = Counter()
    for name, (subroot, paths), above in zip(names, grown, upper):
        for (doc_id, leaf, received), path in zip(sorted(trees[name]), paths):
            folded = received
            for left, right in path + above:
                folded = digest(*left, folded, *right)
            proof = digest(*(node for left, right in path + above for node in left + right))
            expected[None if doc_id < 0 else doc_id, leaf, subroot, root, proof, folded, leaf == received] += 1
    got = merkle_manifest(copied, {"text": "copy"}, fanout, levels)
    assert Counter(map(tuple, got.collect())) == expected
    assert len({verified for *_, verified in expected}) == 2


def test_manifests_of_little_or_nothing(spark, documents, nothing):
    assert merkle_manifest(nothing).count() == 0
    one = merkle_manifest(documents.where("source = 'a'")).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["verified"] and one["proof_sha256"] == digest()


def plain_features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 500)])
def test_draws_match_a_plain_version(spark, documents, longest, buckets):
    rng = random.Random(12)
    target = spark.createDataFrame([(i, line(rng, 50).replace("River", "sea")) for i in range(30)] + [(99, None)], "item_id long, text string")
    bucket = lambda feature: zlib.crc32(feature.encode()) % buckets
    rows = [(r["doc_id"], plain_features(r["text"], longest)) for r in documents.collect()]
    s = Counter(bucket(f) for _, features in rows for f in features)
    t = Counter(bucket(f) for r in target.collect() for f in plain_features(r["text"], longest))
    scored = []
    for doc_id, features in rows:
        gains = [math.floor(1000 * math.log((t[b] + 1) * (sum(s.values()) + buckets) / ((s[b] + 1) * (sum(t.values()) + buckets))))
                 for b in map(bucket, features)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(digest(f"2024:{'' if doc_id is None else doc_id}")[:8], 16)
        scored.append((doc_id, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in scored if r[1] >= sum(20 - k for k in range(longest))), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(able[: len(able) // 10])}
    got = resample(documents, target, longest=longest, buckets=buckets).collect()
    assert Counter(map(tuple, got)) == Counter((*r, ranks.get(r[0])) for r in scored)
    assert len(ranks) > 20


def test_draws_from_nothing_and_for_nothing(documents, nothing):
    assert resample(nothing, documents).count() == 0
    assert resample(documents, nothing).count() == documents.count()
    assert [len(x) for x in feature_buckets(pa.array([None, "", " - "]), 2)] == [0, 0]


def test_parts_of_a_batch_have_the_features_of_their_texts():
    texts = pa.array(["One two", None, "zwölf €uro", "", "Drei Vier fünf"])
    for first in range(5):
        found, owner = feature_buckets(texts.slice(first, 2), 2)
        expected = sorted((k, zlib.crc32(f.encode()) % 10_000) for k, t in enumerate(texts[first : first + 2].to_pylist()) for f in plain_features(t, 2))
        assert sorted(zip(owner.tolist(), found.tolist())) == expected


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def components(prints, bits):
    """Per fingerprint the smallest of its class, by comparing all pairs."""
    found = {p: p for p in prints}
    root = lambda p: p if found[p] == p else root(found[p])
    for a in prints:
        for b in prints:
            if a < b and (a ^ b).bit_count() <= bits:
                low, high = sorted((root(a), root(b)))
                found[high] = low
    return {p: root(p) for p in prints}


def test_simhash_classes_match_all_pairs(documents, nothing):
    rows = [(r["doc_id"], plain_simhash(r["text"])) for r in documents.collect()]
    root = components({p for _, p in rows}, 3)
    lowest = defaultdict(list)
    for doc_id, p in rows:
        lowest[root[p]] += [doc_id] if doc_id is not None else []
    got = simhash_classes(documents).collect()
    assert Counter(map(tuple, got)) == Counter((i, f"{p:016x}", min(lowest[root[p]], default=None)) for i, p in rows)
    assert simhash_classes(nothing).count() == 0 and simhash(None) == simhash(" \n") == 0


def test_trees_keep_every_near_pair(spark, monkeypatch):
    """Fingerprints in tight and loose groups, with shards and leaves so small that the trees grow deep."""
    from inkflow.llm import simhash as module

    rng = random.Random(13)
    prints = set()
    for _ in range(60):
        centre = rng.getrandbits(64)
        for _ in range(rng.choice((1, 5, 60))):
            near = centre
            for _ in range(rng.randrange(7)):
                near ^= 1 << rng.randrange(64)
            prints.add(near)
    pairs = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3}
    values = np.array(sorted(prints), np.uint64)
    for half in module._HALVES:
        split = choose_split(values, half, 1)
        inside, outside = (set(values[side].tolist()) for side in sides(values, half, 1, split))
        assert all({a, b} <= inside or {a, b} <= outside for a, b in pairs if (int(half) & (a ^ b)).bit_count() <= 1)
    met = set()
    for half in module._HALVES:
        tree = module.grow(values[::3], half, 1, 20)
        for shard in module.shards_of(values, tree, half, 1):
            met |= {(a, b) for a, b in pairs if {a, b} <= set(shard.tolist())}
    assert met == pairs
    a, b = near_links(values, 3)
    root = components(prints, 3)
    assert dict(zip(a.tolist(), b.tolist())) == {p: r for p, r in root.items() if p != r}


def test_ranks_number_the_rows_of_every_group(spark):
    rng = random.Random(14)
    rows = [(rng.choice("aaaaab"), rng.randrange(10**9)) for _ in range(3000)] + [("c", 1)]
    got = sorted_ranks(spark.createDataFrame(rows, "name string, value long"), "name", "value").collect()
    for k, name in enumerate("abc"):
        values = sorted(v for n, v in rows if n == name)
        assert sorted((r["rank"], r["value"], r["group_size"], r["group_rank"]) for r in got if r["name"] == name) == [
            (i, v, len(values), k) for i, v in enumerate(values)]
