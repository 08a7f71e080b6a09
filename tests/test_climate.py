"""Monthly climate files: headers, missing cells, markers, footers and rejected cells (made-up site file)."""

from linesmith.plans.weather import climate, yearly
from tests.helpers import weather_line, write_tables

SITE = [
    "Made-up Hill\r",
    "Location 1234E 5678N\r",
    "A * after a value means it was estimated.\r",
    "--- stands for a month with too few days of data.\r",
    "Sunshine note\r",
    "   yyyy  mm   tmax    tmin      af    rain     sun\r",
    "              degC    degC    days      mm   hours\r",
    "   1912   1    7.5     0.4       3    52.3   116.6\r",
    "   1912   2    ---    -3.6      22     ---    73.6\r",
    "   1912   3  -17.5*    2.0      17    41.8   206.5\r",
    "   1912   4    X.5     6.3       5    90.5     ---\r",
    "   1913   1   12.0     6.3       5    90.5     ---\r",
    "Site closed\r",
]


def test_monthly_climate_readings(spark, tmp_path):
    rows = [("metoffice/madeuphilldata.txt", i + 1, line) for i, line in enumerate(SITE)]
    rows.append(rows[7])  # a repeated line
    d = write_tables(spark, tmp_path, {"climate_lines": rows, "weather_lines": [("f", 1, weather_line(when="191201010000", temp="+0010"))]})
    got = sorted((r.line_no, r.year, r.temperature) for r in climate.ingest_monthly_climate(spark, d).collect())
    assert got == [(8, 1912, 75), (10, 1912, -175), (12, 1913, 120)]
    assert climate.rejected_climate_lines(spark, d).first().rejected == 1
    both = sorted(tuple(r) for r in yearly.max_temperature_two_sources(spark, d).collect())
    assert both == [(1912, 75), (1913, 120)]
