import random
import tracemalloc
from itertools import combinations

import numpy as np

import corpus_pipeline
from roadlens.llm import embedding_dedup, exact_dedup, near_dedup


def smallest_reachable(nodes, links):
    group = {node: node for node in nodes}
    for _ in nodes:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_exact_groups_count_nulls_and_repeats(odd):
    found = {(row.doc_id, row.text_sha256[:4]): row for row in exact_dedup.mark_duplicates(odd, keep="largest").collect()}
    assert exact_dedup.mark_duplicates(odd).count() == odd.count()
    by_id = {row.doc_id: row for row in found.values() if row.doc_id}
    assert (by_id[3].keep_id, by_id[3].group_size, by_id[3].kept) == (3, 3, True)
    assert (by_id[1].keep_id, by_id[1].group_size, by_id[1].kept) == (2, 3, False)
    assert by_id[4].group_size == 1


def test_dropping_copies_keeps_one_whole_row_of_each_text(odd, empty):
    kept = exact_dedup.drop_duplicates(odd, keep="largest")
    assert kept.columns == odd.columns
    assert sorted(row.doc_id for row in kept.collect()) == [2, 3, 4, 5, 6, 7]
    assert exact_dedup.drop_duplicates(empty).count() == 0


def test_near_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    texts = {}
    for base in range(12):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([3, 8, 60, 300]))]
        for _ in range(rng.choice([1, 2, 9])):
            own = list(words)
            for _ in range(rng.choice([0, 0, 1, 3])):
                own[rng.randrange(len(own))] = f"v{rng.randrange(10**6)}"
            texts[len(texts)] = " ".join(own)
    sets = {}
    for doc_id, text in texts.items():
        words = text.split()
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}
    links = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    found = near_dedup.group_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {row.doc_id: row.component_id for row in found} == smallest_reachable(sets, links)
    assert {row.doc_id: row.n_shingles for row in found} == {doc_id: len(own) for doc_id, own in sets.items()}


def test_copies_linked_only_through_their_original_are_one_group(spark):
    rng = random.Random(8)
    texts = {}
    for original in (300, 900):
        words = [f"w{rng.randrange(10**6)}" for _ in range(200)]
        texts[original] = " ".join(words)
        for doc_id in range(original - 299, original + 300):
            own = list(words)
            for place in rng.sample(range(5, 195, 6), 3):  # far enough apart for five shingles each
                own[place] = f"v{rng.randrange(10**9)}"
            texts.setdefault(doc_id, " ".join(own))
    found = near_dedup.group_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {row.doc_id: row.component_id for row in found} == {doc_id: 1 if doc_id < 600 else 601 for doc_id in texts}


def test_training_mix_leaves_out_copies_from_80_percent(spark):
    words = [f"w{k}" for k in range(200)]
    changed = [f"v{k}" if k in (20, 60, 100, 140) else word for k, word in enumerate(words)]  # 176 of 216 shingles
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [row.doc_id for row in corpus_pipeline.drop_near_copies(spark, docs, "").collect()] == [1]
    assert near_dedup.drop_near_duplicates(docs).count() == 2


def test_near_groups_of_odd_rows(odd, empty):
    found = near_dedup.group_near_duplicates(odd).collect()
    assert len(found) == odd.count()
    assert {(row.doc_id, row.component_id, row.kept) for row in found} == {
        (None, None, True), (1, 1, True), (2, 2, True), (3, 3, True), (4, 3, False), (5, 5, True), (6, 6, True), (7, 7, True)}
    assert near_dedup.drop_near_duplicates(empty.withColumnRenamed("size", "a.b")).columns[-1] == "a.b"


def test_vector_groups_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 24))
    vectors = {k: (centres[k % 20] + rng.normal(size=24) * 0.3).tolist() for k in range(150)}
    vectors |= {200: vectors[0], 201: None, 202: [0.0] * 24, 203: [float("nan")] * 24, 204: [None] * 24, 205: []}
    whole = {k: np.array(v) / np.linalg.norm(v) for k, v in vectors.items() if k < 201}
    links = [(a, b) for a, b in combinations(whole, 2) if whole[a] @ whole[b] >= 0.9]
    found = {row.vec_id: row for row in embedding_dedup.group_vectors(
        spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")).collect()}
    assert {k: row.component_id for k, row in found.items()} == smallest_reachable(vectors, links)
    assert {k: row.n_links for k, row in found.items()} == {k: sum(k in link for link in links) for k in vectors}
    assert embedding_dedup.group_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_tiles_full_of_near_copies_take_little_memory():
    rng = np.random.default_rng(6)
    vectors = 1 + rng.normal(size=(1500, 64)) * 0.1
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    tracemalloc.start()
    found = sum(len(a) for a, _ in embedding_dedup.close_pairs(vectors, vectors, np.eye(64), 0.9))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 1500 * 1500
    assert peak < 250e6
