"""Ordering, lookup and layout jobs checked by their laws and by brute force."""

import re

import pandas as pd
from pyspark.sql import functions as F

from linesmith.operators.ordering import global_row_number, segmented_prefix_sum
from linesmith.plans import files
from linesmith.plans.weather import lookup, ordering
from tests.helpers import write_tables


def test_segmented_prefix_sum_matches_brute_force(spark):
    rows = [("a", i, i % 7) for i in range(1, 200)] + [("b", i, 1) for i in range(1, 30)]
    df = spark.createDataFrame(rows, "g string, n bigint, v bigint")
    got = segmented_prefix_sum(df, ["g"], F.floor(F.col("n") / 16), [F.col("n")], F.col("v"), "s").toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "n", "v"]).sort_values(["g", "n"])
    pdf["s"] = pdf.groupby("g").v.cumsum() - pdf.v
    merged = got.merge(pdf, on=["g", "n"])
    assert len(merged) == len(rows)
    assert (merged.s_x == merged.s_y).all()


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("x"))
    got = global_row_number(df, [F.col("x").desc()], "position").toPandas()
    assert list(got.position) == list(range(1, 1001))
    assert list(got.x) == sorted(got.x, reverse=True)


def test_sort_laws(spark, small_dir):
    h = ordering.sort_by_temperature_hashed(spark, small_dir, n=3).toPandas()
    assert (h.groupby("temperature").part.nunique() == 1).all()
    for _, g in h.groupby("part"):
        g = g.sort_values("position_in_part")
        assert list(g.position_in_part) == list(range(1, len(g) + 1))
        assert g.temperature.is_monotonic_increasing
    t = ordering.sort_by_temperature_total(spark, small_dir, n=3).toPandas().sort_values("global_position")
    assert list(t.global_position) == list(range(1, len(t) + 1))
    assert t.temperature.is_monotonic_increasing and t.part.is_monotonic_increasing
    assert len(t) == len(h)


def test_boundaries_split_evenly(spark, small_dir):
    temps = ordering.keyed_records(spark, small_dir).select("temperature").toPandas().temperature
    n = len(temps)
    b = ordering.sampled_sort_boundaries(spark, small_dir, n=10).toPandas().sort_values("boundary_index")
    assert list(b.boundary_index) == list(range(1, 10))
    assert b.boundary_value.is_monotonic_increasing
    for i, v in zip(b.boundary_index, b.boundary_value):
        lo, hi = (temps < v).sum(), (temps <= v).sum()
        target = i * n / 10
        assert lo - 0.02 * n <= target <= hi + 0.02 * n


def test_lookups_use_one_part(spark, small_dir, tmp_path):
    records = ordering.keyed_records(spark, small_dir)
    path = str(tmp_path / "lookup")
    assert lookup.add_lookup_files(records, path, 4)
    back = lookup.read_lookup_files(spark, path)
    assert back.count() == records.count()
    assert back.groupBy("temperature").agg(F.countDistinct("part").alias("p")).where("p > 1").count() == 0
    t = back.first().temperature
    hits = lookup.lookup_all(spark, path, [t])
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*part#", plan)
    assert hits.count() == records.where(F.col("temperature") == t).count()
    assert lookup.lookup_all(spark, path, [123456]).count() == 0


def test_later_batches_leave_earlier_lookup_files_alone(spark, small_dir, tmp_path):
    records = ordering.keyed_records(spark, small_dir)
    early = F.pmod(F.xxhash64("source_file"), F.lit(3)) == 0
    root = str(tmp_path / "lookup")

    def content():
        return {p: p.read_bytes() for p in (tmp_path / "lookup").rglob("*") if p.is_file()}

    assert lookup.add_lookup_files(records.where(early), root)
    first = content()
    assert lookup.add_lookup_files(records, root)  # a batch that also repeats every earlier file
    second = content()
    assert first.items() < second.items()
    assert not lookup.add_lookup_files(records.where(~early), root)
    assert lookup.read_lookup_files(spark, root).count() == records.count()
    t = records.first().temperature
    assert lookup.lookup_first_by_temperature(spark, small_dir, t, root).count() == 1
    assert lookup.scan_from_temperature(spark, small_dir, t, 5, root).count() == 5
    assert lookup.lookup_all_by_temperature(spark, small_dir, [t], root).count() == records.where(F.col("temperature") == t).count()
    assert content() == second  # lookups write nothing


def test_seek_skips_equal_key(spark, small_dir):
    rows = lookup.scan_from_temperature(spark, small_dir, t=0, n=5).collect()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]
    assert all(r.temperature > 0 for r in rows)


def test_secondary_sort_ranks(spark, small_dir):
    s = ordering.year_temperature_secondary_sort(spark, small_dir).toPandas().sort_values(["year", "rank_in_year"])
    for _, g in s.groupby("year"):
        assert list(g.rank_in_year) == list(range(1, len(g) + 1))
        assert g.temperature.is_monotonic_decreasing


def test_unsplit_positions_and_offsets(spark, small_dir):
    u = files.scan_unsplit_files(spark, small_dir).toPandas()
    for _, g in u.groupby("source_file"):
        g = g.sort_values("line_no")
        assert list(g.position) == list(range(1, len(g) + 1))
    o = files.scan_with_offsets(spark, small_dir).toPandas()
    assert list(o.position) == list(range(1, len(o) + 1))
    assert o["offset"].is_monotonic_increasing
    first = o.sort_values(["source_file", "line_no"]).groupby("source_file").head(1)
    assert (first["offset"] == 0).all()


def test_odd_lines_and_copies_are_numbered_across_chunks(spark, tmp_path):
    numbers = [0, 1, 7, files.LINE_CHUNK - 1, files.LINE_CHUNK, files.LINE_CHUNK + 5, 9 * files.LINE_CHUNK]
    lines = [("a", n, text) for n, text in zip(numbers, ["x", "", "é\r", None, "", "yy", "z"])] + [("b", 3, "only"), ("", 1, "unnamed")]
    folder = write_tables(spark, tmp_path, {"weather_lines": lines * 2 + [(None, 1, "no file"), ("c", None, "no number")]})
    found = {(r.source_file, r.line_no, r.line): r.position for r in files.scan_unsplit_files(spark, folder).collect()}
    assert found == dict(zip(lines, [1, 2, 3, 4, 5, 6, 7, 1, 1]))
    found = [tuple(r) for r in files.scan_with_offsets(spark, folder).select("offset", "source_file", "line_no", "line").collect()]
    offsets = [0, 2, 3, 7, 7, 8, 11, 0, 0]
    assert found == sorted((offset, *line) for offset, line in zip(offsets, lines))


def test_compaction_keeps_files_whole_and_ordered(spark, small_dir):
    from linesmith.sources.tables import read_raw

    out = files.compact_small_text_files(spark, small_dir, n=3).toPandas()
    src = read_raw(spark, small_dir, "text_lines").toPandas()
    assert sorted(out.line) == sorted(src.line)
    assert out.part.between(0, 2).all()
    parts = []
    for _, g in out.sort_values(["part", "position_in_part"]).groupby("part"):
        assert list(g.position_in_part) == list(range(1, len(g) + 1))
        parts.append("\n".join(["", *g.line, ""]))
    for _, g in src.drop_duplicates(["source_file", "line_no"]).sort_values("line_no").groupby("source_file"):
        assert any("\n".join(["", *g.line, ""]) in part for part in parts)


def test_global_row_number_moves_the_rows_only_to_sort_them(spark, capsys):
    rows = spark.range(5000).select((F.col("id") * 37 % 5000).alias("x"), F.lit("wide text").alias("text"))
    numbered = global_row_number(rows, [F.col("x")])
    numbered.explain()
    moves = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert len(moves) == 1 and "_part" in moves[0]  # the sizes of the sorted partitions
    assert [r.position - r.x for r in numbered.collect()] == [1] * 5000
