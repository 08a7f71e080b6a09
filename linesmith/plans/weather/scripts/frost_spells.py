"""Reads ``date<TAB>highest temperature<TAB>station`` lines, each station's together and in order of date.

Writes ``first day<TAB>last day<TAB>days<TAB>lowest maximum<TAB>station`` for each run of days below 0.
"""

import sys
from datetime import date, timedelta


def main() -> None:
    spell = None  # station, first day, last day, lowest maximum

    def end_spell():
        if spell:
            station, first, last, lowest = spell
            sys.stdout.buffer.write(b"%s\t%s\t%d\t%d\t%s\n" % (str(first).encode(), str(last).encode(), (last - first).days + 1, lowest, station))

    for line in sys.stdin.buffer:
        day, highest, station = line.removesuffix(b"\n").split(b"\t", 2)
        day, highest = date.fromisoformat(day.decode()), int(highest)
        if spell and spell[0] == station and spell[2] + timedelta(1) == day and highest < 0:
            spell = station, spell[1], day, min(spell[3], highest)
            continue
        end_spell()
        spell = (station, day, day, highest) if highest < 0 else None
    end_spell()


if __name__ == "__main__":
    main()
