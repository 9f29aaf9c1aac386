"""daybook: a Spark library that turns a brokerage's daily feed extracts into checked tables.

The library is a set of DataFrame -> DataFrame functions:

* ``sources``    read landing files, feed specs, the holiday reference file and the load ledger;
* ``functions``  column expressions that type and fingerprint raw text;
* ``operators``  snapshots, deduplication, reconciliation, calendars, history, audits and rules;
* ``plans``      whole jobs over a folder of tables, written the way a daily run composes them;
* ``streaming``  the same loads driven by Structured Streaming.
"""

__all__ = ["session", "tables"]
