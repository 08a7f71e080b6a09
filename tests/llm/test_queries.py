"""What the ready-made corpus jobs return over the small tables, against plain versions of their rules."""

import hashlib
import re
import zlib

from linesmith.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_documents_without_repeats(spark, small_dir):
    found = queries.documents_without_repeats(spark, small_dir)
    assert dict(found.dtypes) == {"doc_id": "bigint", "n_words": "bigint", "n_removed": "bigint", "kept_sha256": "string"}
    seen, want = {}, set()
    for i, text in sorted(texts(spark, small_dir).items()):
        words = WORD.findall(text)
        gone = set()
        for k in range(len(words) - 19):
            if seen.setdefault(tuple(words[k : k + 20]), (i, k)) != (i, k):
                gone.update(range(k, k + 20))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want.add((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert set(map(tuple, found.collect())) == want


def test_scores_name_their_fold_and_prediction(spark, small_dir):
    ids = texts(spark, small_dir).keys()
    for job, folds, fold in ((queries.quality_scores, 3, 1), (queries.toxicity_scores, 5, 0)):
        found = job(spark, small_dir)
        assert dict(found.dtypes) == {"doc_id": "bigint", "held_out": "boolean", "score": "double", "predicted": "int"}
        rows = found.collect()
        assert {r.doc_id for r in rows} == ids and len(rows) == len(ids)
        for r in rows:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold)
            assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)


def test_columns_of_groups_and_searches(spark, small_dir):
    ranked = {"query_id": "bigint", "rank": "int", "vec_id": "bigint"}
    assert dict(queries.near_duplicate_groups(spark, small_dir).dtypes) == {"doc_id": "bigint", "n_shingles": "bigint", "component_id": "bigint"}
    assert dict(queries.best_matching_vectors(spark, small_dir).dtypes) == ranked | {"score": "bigint"}
    assert dict(queries.nearest_vectors(spark, small_dir).dtypes) == ranked | {"score": "double"}
