import gzip

from linesmith import cli
from linesmith.sinks.text import read_delimited
from tests.helpers import weather_line


def test_a_second_run_replaces_the_output(spark, small_dir, tmp_path, capsys):
    out = tmp_path / "out"
    for _ in range(2):
        assert cli.main(["max_temperature_by_year", "--input", small_dir, "--output", str(out)]) == 0
    assert capsys.readouterr().out.split() == [str(out)] * 2
    rows = read_delimited(spark, str(out), "year int, max_temperature int").collect()
    assert rows and len({r.year for r in rows}) == len(rows) and None not in {r.max_temperature for r in rows}
    (earlier,) = (tmp_path / "_earlier").iterdir()
    assert sorted(p.read_text() for p in earlier.glob("part-*")) == sorted(p.read_text() for p in out.glob("part-*"))


def test_the_job_on_raw_files_keeps_its_counters(spark, tmp_path):
    lines = [weather_line(temp="+0111"), weather_line(temp="-0078", when="094901010000"), weather_line(temp="+9999", quality="9"),
             weather_line(temp="+0500", quality="\t"), weather_line(temp="x0001"), "short", "", weather_line(temp="+0222", when="x95001010000")]
    (tmp_path / "in" / "deep").mkdir(parents=True)
    (tmp_path / "in" / "a.txt").write_text("\n".join(lines[:3]))
    (tmp_path / "in" / "deep" / "b.gz").write_bytes(gzip.compress("".join(line + "\n" for line in lines[3:]).encode()))
    for _ in range(2):
        assert cli.main(["max_temperature_of_files", "--input", str(tmp_path / "in"), "--output", str(tmp_path / "out")]) == 0
    assert sorted((tmp_path / "out").glob("part-*"))
    text = "".join(p.read_text() for p in (tmp_path / "out").glob("part-*"))
    assert sorted(text.splitlines()) == ["0949\t-78", "1950\t111"]
    text = "".join(p.read_text() for p in (tmp_path / "out" / "_counters").glob("part-*"))
    assert sorted(text.splitlines()) == [
        "Temperature\tMALFORMED\t3", "Temperature\tMISSING\t1", "TemperatureQuality\t\t\t1", "TemperatureQuality\t1\t4", "TemperatureQuality\t9\t1",
    ]
