"""Page verdicts, fill-in-the-middle examples and vector codes against plain Python versions (all rows made up)."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from linesmith.llm import queries
from linesmith.llm.middle import LineEnds, fill_in_middle, restored_text
from linesmith.llm.url_trust import Rule, judge_urls, spread_trust
from linesmith.llm.vector_codes import compress_vectors, hilbert_keys

HTML = '<p>x</p><A class="k" HREF = \'{}\'>there</a> <a href="/here">here</a>'


def plain_example(doc_id, text):
    """One document's lengths, example and text by the rules, written plainly."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("block", [1, 3, 64, 4096])
def test_examples_equal_a_plain_version(spark, block):
    rng = random.Random(3)
    texts = ["".join(rng.choices(["\n", "a", "é", "語", "𝄞", " ", "\r", "<", "<P"], k=rng.randrange(60))) for _ in range(150)]
    rows = [*enumerate(texts), (500, None), (501, ""), (502, "a\n<P>b\n"), (503, "\n" * 5000 + "語" * 9000), (7, texts[7]), (None, "a\nb\n")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, form string")
    found = fill_in_middle(docs, block_bytes=block).withColumn("again", restored_text(F.col("output"), F.col("form")))
    want = [(i, *plain_example(i, t), t or "") for i, t in rows]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert {r.form for r in found.select("form").collect()} == {"plain", "psm", "spm"}


def test_example_digests(spark, small_dir):
    found = queries.fill_in_middle_examples(spark, small_dir)
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in found.collect():
        n, form, before, inside, output = plain_example(r.doc_id, docs[r.doc_id])
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (output, docs[r.doc_id] or "")]
        assert tuple(r) == (r.doc_id, n, form, before, inside, *digests)


def test_line_ends_of_an_empty_text():
    ends = LineEnds(np.empty(0, np.uint8))
    assert (ends.lines, ends.after(0)) == (0, (0, 0))


def test_trust_equals_a_matrix_solution(spark):
    rng = np.random.default_rng(4)
    share = np.where(rng.random((12, 12)) < 0.3, rng.random((12, 12)), 0.0)
    np.fill_diagonal(share, 0)
    share /= np.maximum(share.sum(axis=1, keepdims=True), 1e-9)
    seeds = np.round(rng.random((12, 2)), 1)
    links = [(f"h{i}", f"h{j}", float(share[i, j])) for i, j in zip(*np.nonzero(share))]
    rows = [(f"h{i}", *map(float, s)) for i, s in enumerate(seeds)]
    found = spread_trust(
        spark.createDataFrame(rows, "host string, trust double, distrust double"),
        spark.createDataFrame(links, "source string, target string, share double"), tolerance=1e-9, rounds=200,
    )
    got = {r.host: (r.trust, r.distrust) for r in found.collect()}
    want = np.column_stack([np.linalg.solve(np.eye(12) - 0.85 * m, s) - s for m, s in zip((share.T, share), seeds.T)])
    assert np.allclose([got.get(f"h{i}", (0, 0)) for i in range(12)], want, atol=1e-6)


def test_verdicts_follow_rules_then_links(spark):
    rules = [Rule("block", "net", "/"), Rule("allow", "good.net", "/en/"), Rule("block", "shop.com", "/de/")]
    rows = [
        (1, "HTTP://Sub.Good.NET/en/x?a#b", None, "net/", None), (2, "http://good.net/de/", "", "", ""),
        (3, "http://ring.com/a", HTML.format("HTTPS://Bad.net/x"), "", ""), (4, "http://far.com/a", HTML.format("//ring.com"), "", ""),
        (5, "http://shop.com/en/", HTML.format("/de/"), "", ""), (6, "http://shop.com/de/x", "", "", ""), (7, None, None, None, None),
        (8, "no address", "", "", ""), (9, "http://a.com?u=http://bad.net/", "", "", ""), (10, "http://bad.net/", "", "", ""),
        (10, "http://bad.net/", "", "", ""), (11, "http://magnet/", "", "", ""), (12, "http://good.net#/en/", "", "", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, rule string, host string")
    found = sorted(tuple(r)[:5] for r in judge_urls(pages, rules).collect())
    assert found == [
        (1, "sub.good.net", "/en/x", "good.net/en/", "allow"), (2, "good.net", "/de/", "net/", "block"),
        (3, "ring.com", "/a", None, "block"), (4, "far.com", "/a", None, "block"), (5, "shop.com", "/en/", None, "allow"),
        (6, "shop.com", "/de/x", "shop.com/de/", "block"), (7, "", "", None, "allow"), (8, "", "", None, "allow"),
        (9, "a.com", "", None, "allow"), (10, "bad.net", "/", "net/", "block"), (10, "bad.net", "/", "net/", "block"),
        (11, "magnet", "/", None, "allow"), (12, "good.net", "", None, "allow"),
    ]
    assert judge_urls(pages.where("false"), rules).count() == 0


def test_page_verdict_columns(spark, small_dir):
    found = queries.page_verdicts(spark, small_dir)
    assert found.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    assert found.count() == spark.read.parquet(f"{small_dir}/pages.parquet").count()


def test_neighbours_on_a_hilbert_curve_touch():
    for bits, width in [(3, 2), (2, 3), (2, 4)]:
        points = np.stack(np.meshgrid(*[np.arange(1 << bits)] * width), axis=-1).reshape(-1, width)
        keys = hilbert_keys(points, bits)
        assert sorted(keys) == list(range(len(points)))
        assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing everything with everything."""
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = -(-max(len(v) for _, v in rows) // parts) * parts
    x = np.floor(np.array([[*v, *[0.0] * (width - len(v))] for _, v in rows]) * 256).astype(int).reshape(len(rows), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        apart = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = apart.argmin(axis=2)
        if turn < rounds:
            for part, entry in np.unique(np.stack([np.tile(np.arange(parts), len(x)), codes.ravel()], axis=1), axis=0):
                of = x[codes[:, part] == entry, part]
                books[part, entry] = of.sum(axis=0) // len(of)
    return [(i, bytes(c.tolist()).hex(), int(e)) for (i, _), c, e in zip(rows, codes, apart.min(axis=2).sum(axis=1))], books


@pytest.mark.parametrize("width,parts,entries", [(32, 16, 64), (10, 4, 3), (70, 1, 9)])
def test_codes_equal_a_plain_version(spark, width, parts, entries):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(9, width))
    good = (centres[rng.integers(0, 9, 900)] + rng.normal(scale=0.02, size=(900, width))).astype(np.float32)
    good[100:250] = good[100]
    rows = [(3 * i, v.tolist()) for i, v in enumerate(good)] + [(None, good[5].tolist()), (6, good[9].tolist()), (6, good[9].tolist()), (1, []), (4, [0.5])]
    odd = [(7, None), (8, [None, 1.0]), (9, [float("nan")] * width), (10, [float("-inf")])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id bigint, embedding array<float>, code string")
    found, codebooks = compress_vectors(table.repartition(3), parts, entries)
    want, books = plain_codes(rows, parts, entries, 2)
    assert (codebooks == books).all()
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert compress_vectors(table.where("vec_id > 6 and vec_id < 9"), parts, entries)[0].count() == 0


def test_vector_code_columns(spark, odd_dir):
    found = queries.vector_codes(spark, odd_dir)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet")
    usable = [(r.vec_id, r.embedding) for r in rows.collect() if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()]
    want, books = plain_codes(usable, 16, 64, 2)
    got = found.collect()
    assert sorted(tuple(r)[:3] for r in got) == sorted(want)
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()}
    labels = {r.vec_id: r.label for r in rows.collect()}
    totals = {}
    for i, _, error in want:
        totals[labels[i]] = totals.get(labels[i], 0) + error
    assert all(r.label_error == totals[labels[r.vec_id]] for r in got)
