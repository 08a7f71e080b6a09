"""Listening, traffic, word and integer jobs on small made-up logs."""

from linesmith.plans import listening, numbers, traffic, words
from tests.helpers import write_tables


def _listens(spark, tmp_path, lines):
    return write_tables(spark, tmp_path, {"listen_lines": [("listens/p0", line) for line in lines]})


def test_listening_branches_apply_their_own_rules(spark, tmp_path):
    lines = [
        "1 10 1 0 0",      # listen and sum
        "1 10 1 0 0",      # repeated listener: counted once, summed twice
        "2 10 0 1 1",      # second listener
        "3 11 0 0 1",      # skip-only: not a listen, but summed
        "x 12 1 0 0",      # bad user: invalid listen, valid sum
        "4 13 1 0 y",      # bad skip: a listen, invalid sum
        "",                # blank
        "5 14",            # too few fields
        "6 15 1 0 0 ",     # trailing space
        "7  16 1 0 0",     # doubled space shifts the fields
    ]
    d = _listens(spark, tmp_path, lines)
    stats = {r.track_id: tuple(r)[1:] for r in listening.track_statistics(spark, d).collect()}
    assert stats[10] == (2, 3, 2, 1, 1)
    assert stats[11] == (0, 0, 0, 0, 1)
    assert stats[12] == (0, 1, 1, 0, 0)
    assert stats[13] == (1, 0, 0, 0, 0)
    assert stats[15] == (1, 1, 1, 0, 0)
    assert 14 not in stats and 16 not in stats
    merged = sorted(tuple(r) for r in listening.merge_partial_track_stats(spark, d).collect())
    assert merged == sorted((k, *v) for k, v in stats.items())
    counts = {(r.branch, r.reason): r["count"] for r in listening.listening_rejections(listening.listens(spark, d)).collect()}
    assert counts[("listeners", "not_listen")] == 1
    assert counts[("listeners", "invalid")] == 4
    assert counts[("sums", "invalid")] == 4


def test_top_tracks_order_and_ranks(spark, small_dir):
    top = listening.top_tracks_by_listeners(spark, small_dir, k=5).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    keys = [(-r.listeners, -r.plays, r.track_id) for r in top]
    assert keys == sorted(keys)


def test_approx_listeners_error_bounds(spark, small_dir):
    exact = {r.track_id: r.listeners for r in listening.unique_listeners(spark, small_dir).collect()}
    est = {r.track_id: r.est_listeners for r in listening.approx_unique_listeners(spark, small_dir).collect()}
    assert set(est) == set(exact)
    errs = [abs(est[t] - exact[t]) / exact[t] for t in exact]
    assert max(errs) <= 0.25
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_traffic_routes_and_keyed_import(spark, tmp_path):
    lines = [
        "1772325211552\t10999999999\tap\tmac\thost\tcat\t1\t2\t3\t4\t200",
        "1772325211999\t10999999999\tap\tmac\thost\tcat\t1\t2\t3\t4\t200",
        "1772325211999\t10999999999\tap\tmac\thost\tcat\t1\t2\t3\t4\t200",
        "1772325212000\t12345678\tap\tmac\thost\tcat\t1\t1\t1\t1\t",
        " 1772325213000\t12345678\tap\tmac\thost\tcat\t-\t1\t1\t1\t",
        "2026-03-01\t12345678\tap\tmac\thost\tcat\t1\t1\t1\t1\t",
        "1772325214000\t87654321",
    ]
    d = write_tables(spark, tmp_path, {"traffic_lines": [("t/h0", x) for x in lines]})
    totals = {r.msisdn: tuple(r)[1:] for r in traffic.traffic_totals(spark, d).collect()}
    assert totals == {"10999999999": (3, 6, 9, 12), "12345678": (2, 2, 2, 2)}
    routes = {r.msisdn: r.route for r in traffic.traffic_totals_by_route(spark, d).collect()}
    assert routes == {"10999999999": 0, "12345678": 1}
    table = {r.row_key: (r.date, r.msisdn) for r in traffic.load_traffic_table(spark, d).collect()}
    assert table["10999999999:20260301003331"] == ("1772325211999", "10999999999")
    assert table["12345678:20260301003333"] == (" 1772325213000", "12345678")
    assert len(table) == 4


def test_word_tokens_and_counts(spark, tmp_path):
    rows = [("w/d0", 1, "the\tThe\tthe \t\tTHE\t"), ("w/d0", 2, ""), ("w/d0", 3, "\t\t"), ("w/d0", 4, "hello\tcafé")]
    d = write_tables(spark, tmp_path, {"text_lines": rows})
    counts = {r.word: r["count"] for r in words.word_count(spark, d).collect()}
    assert counts == {"the": 1, "The": 1, "the ": 1, "": 2, "THE": 1, "hello": 1, "café": 1}
    routes = {r.word: r.route for r in words.word_count_by_route(spark, d).collect()}
    assert routes["hello"] == 0 and routes["the"] == 1
    assert words.term_line_count(spark, d).first()["count"] == 1
    assert words.term_line_count(spark, d, term="the").first()["count"] == 1


def test_pairs_far_apart_and_duplicates(spark, tmp_path):
    big, small = 9_000_000_000, -9_000_000_000
    lines = [f"{big}\t1", f"{small}\t1", "3\t3", "3\t3", "3\t2", "3\t1", "2\t2", "2\t1", "1\t1", "", "7", "NaN\t1",
             " 1\t2", "1\t2\textra", "99999999999999999999\t1"]
    d = write_tables(spark, tmp_path, {"pair_lines": [("p/0", x) for x in lines]})
    asc = [(r.first, r.second, r.position) for r in numbers.sort_pairs(spark, d).orderBy("position").collect()]
    assert [(a, b) for a, b, _ in asc] == [(small, 1), (1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (3, 2), (3, 3), (big, 1)]
    assert [p for _, _, p in asc] == list(range(1, 10))
    mixed = [(r.first, r.second) for r in numbers.sort_pairs_mixed_direction(spark, d).orderBy("position").collect()]
    assert mixed[:4] == [(big, 1), (3, 1), (3, 2), (3, 3)]
    mins = {r.first: r.min_second for r in numbers.group_min(spark, d).collect()}
    assert mins[3] == 1 and mins[1] == 1
    assert numbers.rejected_pair_lines(spark, d).first().rejected == 5


def test_numbers_empty_and_ties(spark, tmp_path):
    d = write_tables(spark, tmp_path, {"number_lines": [("n/0", x) for x in ["", " ", "n/a", "1.5"]]})
    assert numbers.global_max(spark, d).first().max_value is None
    lines = ["5", "+5", "-3", "5", "99999999999999999999", " 7"]
    d2 = write_tables(spark, tmp_path / "b", {"number_lines": [("n/0", x) for x in lines]})
    top = [(r["rank"], r.value) for r in numbers.top_k_numbers(spark, d2, k=3).collect()]
    assert top == [(1, 5), (2, 5), (3, 5)]
    assert numbers.invalid_number_lines(spark, d2).first().invalid == 2
