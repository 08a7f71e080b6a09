"""Filter program for piped jobs: reads ``source_file, line_no, year, temperature, quality`` rows
(tab-separated) on standard input and writes back only rows whose temperature is not 9999 and
whose quality code is 0, 1, 4, 5 or 9."""

import sys

GOOD = {"0", "1", "4", "5", "9"}


def main() -> int:
    for raw in sys.stdin:
        fields = raw.rstrip("\n").split("\t")
        if len(fields) < 5:
            continue
        if fields[3] != "9999" and fields[4] in GOOD:
            sys.stdout.write(raw if raw.endswith("\n") else raw + "\n")
    return 0


if __name__ == "__main__":
    sys.exit(main())
