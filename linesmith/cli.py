"""Command-line entry point: run one job with an input folder and an output path.

    python -m linesmith.cli <job> --input <data_dir> --output <path> [--master URL] [--param name=value ...]

The job writes to ``--output`` (or, for jobs without written output, stores
its result rows there as Parquet). What an earlier run left there is set
aside in the folder ``_earlier`` next to it.
"""

from __future__ import annotations

import argparse
import ast
import sys

from linesmith.plans import listening, numbers, traffic, words
from linesmith.plans.weather import daily, raw_files, stations, yearly
from linesmith.session import build_session
from linesmith.sinks.publish import fresh_output

# Jobs whose own output is text written to the output path.
WRITING_JOBS = {
    "max_temperature_by_year": yearly.max_temperature_by_year,
    "max_temperature_gzip_output": yearly.max_temperature_gzip_output,
    "max_temperature_parameterized": yearly.max_temperature_parameterized,
    "mean_daily_max_temperature": daily.mean_daily_max_temperature,
    "max_temperature_by_usaf_wban": stations.max_temperature_by_usaf_wban,
    "track_statistics": listening.track_statistics,
    "traffic_totals": traffic.traffic_totals,
    "word_count": words.word_count,
    "sort_pairs": numbers.sort_pairs,
    # This one reads a folder of raw weather files instead of tables.
    "max_temperature_of_files": raw_files.max_temperature_of_files,
}

# Jobs whose result rows are stored as Parquet at the output path.
RESULT_JOBS = {
    "yearly_weather_report": yearly.yearly_weather_report,
    "station_climate_summary": stations.station_climate_summary,
    "unique_listeners": listening.unique_listeners,
    "track_totals": listening.track_totals,
    "daily_max_temperature": daily.daily_max_temperature,
}


def _params(pairs: list[str]) -> dict:
    out = {}
    for pair in pairs:
        name, _, text = pair.partition("=")
        try:
            out[name] = ast.literal_eval(text)
        except (ValueError, SyntaxError):
            out[name] = text
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linesmith")
    parser.add_argument("job", choices=sorted({**WRITING_JOBS, **RESULT_JOBS}))
    parser.add_argument("--input", required=True, help="folder holding the raw tables as <name>.parquet, or raw files")
    parser.add_argument("--output", required=True, help="output path; earlier output there is set aside")
    parser.add_argument("--master", help="Spark master; without it the settings given to spark-submit stand")
    parser.add_argument("--param", action="append", default=[], help="extra job parameter as name=value")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    params = _params(args.param)
    if args.job in WRITING_JOBS:
        WRITING_JOBS[args.job](spark, args.input, output=args.output, **params)
    else:
        RESULT_JOBS[args.job](spark, args.input, **params).write.parquet(fresh_output(spark, args.output, args.job))
    print(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
