"""Corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
import xxhash

from quarry.llm import exact, jobs, language, mixing, neighbours, passages, pieces, sharding, simhash, tokens, toxicity
from tests.oracle import data_dir

WORD = re.compile("[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, lang string, source string, kept string, score string"


def texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, blanks, one very long word and text."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(40)]
    shared = " ".join(rng.choices(words, k=60))
    out = [None, "", " \t\n", "\n", "a", "A a\ta\r\na", "x" * 3000, "a b c " * 900, "日本語 テキスト 😀", "123 ---", "▁ ▁"]
    out += base + base[:10] + [b.replace(" ", "  ") for b in base[:5]] + [b.upper() for b in base[:5]]
    out += [f"{b} {shared} {rng.choice(words)}" for b in base[:15]] + [b + " end" for b in base]
    return out


@pytest.fixture(scope="module")
def rows():
    return [(i * 3, t, ("en", "fr", None)[i % 3], ("a", "a", "b", None)[i % 4], "k", "s") for i, t in enumerate(texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With columns that clash with names the operators give, a row without an id and a repeated row."""
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def odd(spark, rows):
    return spark.createDataFrame([*rows, rows[20], (None, "no id at all here", None, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_duplicates(docs, odd, nothing, rows):
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[re.sub("[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    expected = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest())
                for k, g in groups.items() for _, i in g}
    assert {tuple(r) for r in exact.deduplicate(docs).collect()} == expected
    kept = exact.keep_rows(odd)
    assert kept.columns == odd.columns and kept.count() == len(groups) + 1
    assert exact.deduplicate(nothing).count() == 0 and exact.keep_rows(nothing).count() == 0


def test_known_texts_are_repeats_and_new_ones_are_grouped(spark, docs):
    index = exact.build_index(exact.digests(docs.where("doc_id < 60")))
    fresh = spark.createDataFrame([(1000, "a"), (1001, "never seen"), (1002, "never  seen")], "doc_id bigint, text string")
    got = {r.doc_id: (r.keep_id, r.kept) for r in exact.deduplicate(fresh, index).collect()}
    assert got == {1000: (12, False), 1001: (1002, False), 1002: (1002, True)}


@pytest.mark.parametrize("n", [1, 2, 3, 50, 1000])
def test_perfect_hash_fills_every_slot(n):
    words = np.random.default_rng(n).integers(0, 2**63, (n, 4)).astype(np.uint64)
    seeds = exact.perfect_hash(words)
    slots = exact._slot(words, seeds[(words[:, 0] % np.uint64(len(seeds))).astype(int)], n)
    assert sorted(slots) == list(range(n))


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), seed=42)
              for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(docs, odd, nothing, rows):
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
            changed |= least < group[a]
            group[a] = min(group[a], least)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}
    kept = simhash.keep_first(odd)
    assert kept.columns == odd.columns and kept.count() == len(set(group.values())) + 1
    assert simhash.near_duplicates(nothing).count() == 0


def test_close_fingerprints_always_meet(spark):
    """Every fingerprint within three bits is linked, wherever the bits lie; farther ones are not."""
    rng = random.Random(1)
    for bits in (1, 2, 3, 4):
        pairs = []
        for i in range(300):
            a = rng.getrandbits(64)
            b = a
            for bit in rng.sample(range(64), bits):
                b ^= 1 << bit
            pairs += [(2 * i, a), (2 * i + 1, b)]
        nodes = spark.createDataFrame([(n, p - (1 << 64) if p >> 63 else p) for n, p in pairs], "node bigint, print bigint")
        found = {tuple(sorted(r)) for r in simhash.links(nodes).collect()}
        assert found == ({(2 * i, 2 * i + 1) for i in range(300)} if bits < 4 else set())


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = dict(simhash.components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert got == {**dict.fromkeys(range(51), 0), **dict.fromkeys(range(100, 160), 100)}


def test_repeated_passages(docs, odd, nothing, rows):
    seen, expected = set(), {}
    for i, t, *_ in rows:
        words = WORD.findall(t or "")
        keep = [True] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                keep[at:at + 20] = [False] * 20
            seen.add(window)
        expected[i] = (len(words), keep.count(False), " ".join(w for w, k in zip(words, keep) if k))
    got = passages.remove_repeats(odd).where("doc_id IS NOT NULL").collect()
    assert len(got) == len(rows) + 1 and {r[0]: tuple(r[1:]) for r in got} == expected
    assert sum(n for _, n, _ in expected.values()) > 500
    assert passages.remove_repeats(nothing).count() == 0


def test_common_passage_is_not_gathered(spark, odd, monkeypatch):
    """One passage in ever other surroundings: no shard holds all segments of its anchor, and the same words are found."""
    rng = random.Random(8)
    passage = " ".join(f"p{i}" for i in range(60))
    made_up = [(i, " ".join([*(f"w{rng.random()}" for _ in range(25)), passage, *(f"w{rng.random()}" for _ in range(25))]))
               for i in range(300)]
    docs = odd.select("doc_id", "text").unionByName(
        spark.createDataFrame([(1000 + i, t) for i, t in made_up], "doc_id bigint, text string"))

    def covered(found):
        return {(r.doc_id, w) for r in found.collect() for w in range(r.start, r.start + r.n)}

    expected = covered(passages.repeated_intervals(docs))
    assert {(1000 + i, w) for i in range(1, 300) for w in range(25, 66)} <= expected
    compare = passages._compare

    def bounded(group):
        assert group["anchor"].value_counts().max() < 50
        return compare(group)

    monkeypatch.setattr(passages, "_compare", bounded)
    assert covered(passages.repeated_intervals(docs, common=50)) == expected


def test_shards_hold_whole_groups_evenly(odd, nothing):
    got = sharding.pack(odd, shards=8).collect()
    text = {r.doc_id: r.text or "" for r in odd.collect()}
    assert len(got) == odd.count() and {r.shard for r in got} == set(range(8))
    place = defaultdict(set)
    for r in got:
        assert (r["size"], r.text_crc32) == (len(text[r.doc_id].encode()) + 1, zlib.crc32(text[r.doc_id].encode()))
        place[text[r.doc_id]].add(r.shard)
    assert all(len(s) == 1 for s in place.values())
    for shard in range(8):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    assert sharding.pack(nothing, shards=8).count() == 0


def test_packing_respects_capacity():
    rng = random.Random(3)
    sizes = [rng.randint(1, 400) for _ in range(3000)] + [5000]
    placed = Counter()
    for size, shard in zip(sizes, sharding.best_fit_decreasing(sizes, 1000)):
        placed[shard] += size
    assert placed.pop(0) == 5000 and max(placed.values()) <= 1000
    assert len(placed) <= -(-sum(sizes[:-1]) // 1000) + 1
    assert sharding.even_shards([], 8) == []
    # One group with over half of the bytes has a shard to itself; the others stay even.
    assert sorted(Counter(sharding.even_shards([1] * 350 + [1000] + [1] * 350, 8)).values()) == [1] + [100] * 7


def mixed_sources(blocks: dict[str, int], weights: dict[str, float]) -> list[str]:
    place = {at: source for source, _, places in mixing.plan_mix(blocks, weights) for at in places}
    return [place[i] for i in range(sum(blocks.values()))]


def test_mix_keeps_within_one_block_and_places_all():
    blocks, weights = {"a": 700, "b": 90, "c": 41, "d": 5}, {"a": 5.0, "b": 3.0, "c": 1.7}
    order = mixed_sources(blocks, weights)
    assert Counter(order) == blocks and order[-5:] == ["d"] * 5


@pytest.mark.parametrize("blocks, weights", [
    ({"a": 700, "b": 90, "c": 41}, {"a": 5.0, "b": 3.0, "c": 1.7}),
    # A third of all rows in one source, the rest in equal ones; weights are roots of sizes.
    ({"big": 20000, **{f"s{i}": 2000 for i in range(20)}}, {"big": 20000 ** 0.5, **{f"s{i}": 2000 ** 0.5 for i in range(20)}}),
    # A target far below a thousandth.
    ({"big": 50000, "tiny": 20}, {"big": 1.0, "tiny": 0.0001}),
])
def test_mix_stays_within_one_block_of_the_given_weights(blocks, weights):
    """Until the first source runs out, however many blocks that takes."""
    total, so_far = sum(weights.values()), Counter()
    for n, source in enumerate(mixed_sources(blocks, weights), 1):
        so_far[source] += 1
        assert all(abs(so_far[s] - n * w / total) < 1 + 1e-6 for s, w in weights.items())
        if so_far[source] == blocks[source]:
            break


def test_mixed_rows(odd, nothing):
    got = mixing.mix(odd).collect()
    assert len(got) == odd.count()
    assert {r.block_place for r in got} == set(range(len({(r.source, r.block) for r in got})))
    ordered = mixing.in_mixed_order(odd)
    assert ordered.columns == odd.columns and ordered.count() == odd.count()
    assert mixing.in_mixed_order(nothing).count() == 0


def test_encodings_equal_the_libraries(spark, docs, rows, tmp_path):
    library = sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_file("piece_bpe_32k.model"))
    path = jobs.tokenizer_file("piece_bpe_32k.model")
    got = docs.select("doc_id", pieces.encode_column(path, docs.text).alias("ids"))
    got = {r[0]: (list(r[1]), r[2]) for r in got.select("*", pieces.decode_column(path, got.ids)).collect()}
    for i, t, *_ in rows:
        ids = library.encode(t or "", add_bos=True, add_eos=True)
        assert got[i] == (ids, library.decode(ids))
    whole = tokenizers.Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json"))
    more = docs.unionByName(spark.createDataFrame([(9999, "a<|endoftext|> b", "", "", "", "")], DOCS))
    expected = {i: len(whole.encode(t or "", add_special_tokens=False).ids)
                for i, t in more.select("doc_id", "text").collect()}
    for _ in range(2):  # the second time from the cache, which then gains nothing
        counts = tokens.count_tokens(more, jobs.tokenizer_file("byte_bpe_50k.json"), str(tmp_path / "cache"))
        assert {r.doc_id: r.n_tokens for r in counts.collect()} == expected
        assert spark.read.parquet(str(tmp_path / "cache")).count() == len({t or "" for (t,) in more.select("text").collect()})


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    vectors = (centres[rng.integers(0, 30, 4000)] + 0.3 * rng.normal(size=(4000, 16))).astype(np.float32)
    vectors[1:40] = vectors[0]
    data = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [1.0, None] * 8), (5080, [1.0])]
    table = spark.createDataFrame(data + bad, "vec_id bigint, embedding array<float>")
    got = defaultdict(list)
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 4000, 20):
        score = vectors.astype(np.float64) @ vectors[q]
        score[q] = -np.inf
        hits += len(set(got[q]) & set(np.lexsort((np.arange(4000), -score))[:20].tolist()))
    assert set(got) == set(range(0, 4000, 20)) and hits >= 0.9 * 20 * 200
    assert got[0] == list(range(1, 21))
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_lists_return_only_vectors_that_can_be_among_the_nearest():
    """Made-up vectors in two lists; 40 copies of one vector count as k + 1, and a query is not its own neighbour."""
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.normal(size=(500, 8)), np.ones((40, 8))]).astype(np.float32)
    ids, queries = np.arange(540)[::-1], vectors[[0, 520]]
    stored = pa.table({"vec_id": ids, "vector": list(vectors), "list": np.arange(540) % 2})
    scores = queries.astype(np.float64) @ vectors.T
    scores[[0, 1], [0, 520]] = -np.inf
    least = np.array([np.sort(scores[0])[-3], 8.0])
    asking = pa.table({"query_id": ids[[0, 520]], "vector": list(queries), "least": least, "lists": [[0, 1], [0, 1]]})
    found = neighbours._scan(5)(stored, asking).to_pylist()
    expected = [(539, int(ids[i])) for i in np.argsort(-scores[0])[:3]]
    high = sorted(int(ids[i]) for i in np.flatnonzero(scores[1] > 8.0))
    assert [(r["query_id"], r["vec_id"]) for r in found][:3] == expected
    rest = [r["vec_id"] for r in found[3:]]
    assert len(rest) == 5 and sorted(rest) == sorted([*high, *range(40)][:5])


def test_every_query_finds_k_vectors(spark):
    """A query reads few lists of made-up groups of 15, yet there are always k neighbours."""
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(400, 16)), 15, axis=0) + rng.normal(0, 0.01, (6000, 16))
    table = spark.createDataFrame(enumerate(vectors.tolist()), "vec_id bigint, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), 40)
    assert {r[1] for r in found.groupBy("query_id").count().collect()} == {40} and found.count() == 300 * 40


@pytest.mark.parametrize("groups,lists", [(30, 400), (300, 1500), (30, 4000), (2000, 4000)])
def test_vectors_are_filed_under_their_nearest_centroid(groups, lists):
    """Made-up vectors in groups: the graph of centroids must lead from any group to any other."""
    rng = np.random.default_rng(1)
    points = rng.normal(0, 1, (groups, 64))[rng.integers(0, groups, 20_000)] + rng.normal(0, 0.25, (20_000, 64))
    points = points.astype(np.float32)
    index = neighbours.link(neighbours._balanced_clusters(points, lists, rng), 1.0)
    some = points[:1000]
    nearest = np.argmin((index.centroids ** 2).sum(axis=1) - 2 * some @ index.centroids.T, axis=1)
    assert 16 * index.graph.shape[1] < lists
    assert np.mean([lists[0] == nearest[at] for at, lists in index.file(some)]) >= 0.95


def test_models_on_held_out_documents(spark, nothing):
    found = jobs.document_languages(spark, data_dir("sf0.01"))
    truth = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    held = found.where("held_out").join(truth, "doc_id")
    assert held.where("lang = lang_pred").count() > 0.95 * held.count()
    scored = jobs.document_toxicity(spark, data_dir("sf0.01"))
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet")
    held = scored.where("held_out").join(labels, "doc_id")
    assert held.where("toxic = predicted").count() > 0.95 * held.count()
    assert held.where("toxic = 1 AND predicted = 1").count() > 0.7 * held.where("toxic = 1").count()
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 !", "x")], "doc_id bigint, text string, score string")
    model = language.fit_languages(nothing)
    assert {(r.lang_pred, r.score) for r in language.identify(odd, model).collect()} == {("und", 0.0)}
    blank = toxicity.fit_toxicity(nothing.withColumn("toxic", nothing.doc_id))
    assert {r.score for r in toxicity.score_toxicity(odd, blank).collect()} == {0.5}


def test_pipeline_keeps_columns(spark, odd, tmp_path):
    import corpus_pipeline

    assert "TOKENIZER_DIR" in os.environ
    now = odd
    for name, stage in corpus_pipeline.STAGES:
        now = stage(spark, now, "")
        now.write.parquet(str(tmp_path / name))
        now = spark.read.parquet(str(tmp_path / name))
        if name != "token_ids":
            assert now.columns == odd.columns
    assert now.count() > 40 and now.where("NOT lossless").count() <= 1


def test_pipeline_returns_the_mixed_order(spark, tmp_path):
    """The later files of the mix are the larger ones, which Spark reads first."""
    import corpus_pipeline

    mix = spark.range(600).selectExpr("id * 7 % 600 AS doc_id", "id AS place", "'a' AS source",
                                      "repeat(concat('word', id, ' '), 1 + cast(id / 20 AS int)) AS text")
    ordered = mix.repartitionByRange(4, "place").sortWithinPartitions("place").drop("place")
    ordered.write.option("maxRecordsPerFile", 100).parquet(str(tmp_path / "mix"))
    stored = spark.read.parquet(str(tmp_path / "mix"))
    assert len(stored.inputFiles()) > 4 and [r.doc_id for r in stored.collect()] != [i * 7 % 600 for i in range(600)]
    got = corpus_pipeline.encoded(spark, stored, "").select("position", "doc_id").collect()
    assert sorted(map(tuple, got)) == [(i, i * 7 % 600) for i in range(600)]
