"""Made-up landing files for the tests."""

import datetime as dt

from daybook.sources.feeds import FEEDS


def landing_file(feed, values, stamp, written=dt.datetime(2026, 2, 27, 9)):
    """A landing file with one made-up record."""
    spec = FEEDS[feed]
    header_of = {column: header for header, column in reversed(spec.aliases)}
    lines = [[header_of[c] for c in spec.column_names], [values.get(c, "") for c in spec.column_names]]
    body = "".join("\t".join(f'"{x}"' for x in line) + "\n" for line in lines).encode("latin-1")
    return f"/landing/{spec.glob.replace('*', stamp)}", written, len(body), bytearray(body)


LISTING = "path string, modification_time timestamp, length bigint, content binary"
