"""Vector searches against brute force, and quality scores on held-out documents (all rows made up)."""

import random

import numpy as np

from linesmith.llm.exact_search import exact_top_k
from linesmith.llm.neighbours import fit_lists, nearest_neighbours
from linesmith.llm.quality import fit_quality, score_quality

SCHEMA = "vec_id bigint, embedding array<float>, id string"


def vectors(spark):
    rng = np.random.default_rng(6)
    good = rng.normal(size=(700, 12)).astype(np.float32)
    good[50:250] = good[50]
    odd = [None, [], [None, 1.0], [float("nan")] * 12, [float("inf")] * 12]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(good)] + [(1000 + 20 * i, v, "x") for i, v in enumerate(odd)]
    return good.astype(float), spark.createDataFrame([*rows, rows[7]], SCHEMA)


def brute(good, step, k):
    for query in range(0, len(good), step):
        scores = (good * good[query]).sum(axis=1)
        yield from ((query, n + 1, int(i), scores[i]) for n, i in enumerate([i for i in np.lexsort((np.arange(len(good)), -scores)) if i != query][:k]))


def test_exact_search_equals_brute_force(spark):
    good, rows = vectors(spark)
    found = exact_top_k(rows.where("vec_id % 100 = 0"), rows).collect()
    assert sorted(map(tuple, found)) == sorted(brute(np.floor(good * 1024), 100, 10))
    assert exact_top_k(rows.where("false"), rows.where("false")).count() == 0


def test_neighbours_have_high_recall_and_exact_scores(spark):
    good, rows = vectors(spark)
    found = {(r.query_id, r.vec_id): r.score for r in nearest_neighbours(rows.where("vec_id % 20 = 0"), rows).collect()}
    want = {(q, i): s for q, _, i, s in brute(good, 20, 20)}
    assert len(found) == len(want) and len(found.keys() & want.keys()) >= 0.9 * len(want)
    assert all(abs(found[k] - want[k]) < 1e-9 for k in found.keys() & want.keys())
    assert nearest_neighbours(rows.where("false"), rows.where("false")).count() == 0


def test_many_lists_are_probed_in_part(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 16))
    good = centres[rng.integers(0, 40, 3000)] + 0.3 * rng.normal(size=(3000, 16))
    good[100:500] = good[100]
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(good)], SCHEMA.replace("float", "double"))
    want = {(q, i): s for q, _, i, s in brute(good, 20, 20)}
    levels = fit_lists(np.column_stack([good, np.zeros(len(good))]), 60, 20, 0.95, most_centres=8)
    assert [len(centres) for centres, _ in levels] == [8, 8] and np.prod([probes for _, probes in levels]) < 32
    for most_centres in (8, 100):
        found = nearest_neighbours(rows.where("vec_id % 20 = 0"), rows, list_rows=50, most_centres=most_centres).collect()
        # Equal vectors have equal scores, so hits are counted by score.
        last = {q: s for (q, _), s in want.items()}
        assert len(found) == len(want) and sum(r.score >= last[r.query_id] - 1e-9 for r in found) >= 0.9 * len(want)


def test_quality_is_learned(spark):
    rng = random.Random(7)

    def text(good):
        return " ".join(rng.choice(["river", "stone", "walking", "calmly", "lamps"]) + ("" if good else rng.choice(["!!", "%%", "##"])) for _ in range(40))

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(600)]
    model = fit_quality(spark.createDataFrame([r[1:] for r in rows[:400]], "text string, label int"))
    docs = spark.createDataFrame([*[(i, t) for i, t, _ in rows[400:]], (900, None), (901, "")], "doc_id bigint, text string")
    scores = {r.id: r.score for r in score_quality(docs, model).collect()}
    assert all((scores[i] >= 0.5) == bool(label) for i, _, label in rows[400:]) and scores[900] == scores[901]


def test_a_vector_longer_than_all_sampled_ones_is_found(spark):
    rows = [(i, [1.0, i / 100], "x") for i in range(60)] + [(60, [0.5, 0.5, 0.5, 9.0], "x")]
    rows = spark.createDataFrame(rows, SCHEMA.replace("float", "double"))
    found = nearest_neighbours(rows.where("vec_id >= 59"), rows, k=60, sample_rows=5).collect()
    assert len(found) == 120 and {(r.query_id, r.vec_id) for r in found} >= {(59, 60), (60, 59)}
