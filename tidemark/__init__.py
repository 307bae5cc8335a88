"""tidemark: Spark-native jobs for price ticks, text feeds and nested invoices.

The package turns landed quote responses into labelled ticks, summarises
ticks over event-time windows, counts tokens of text feeds and flattens
nested invoice records, both over tables and over Structured Streaming
sources.  Every transform is a ``DataFrame -> DataFrame`` function built
from Spark's own operators, so Catalyst plans it and the same code runs
on a laptop and on a cluster.

Sub-packages:

* ``functions`` - column expressions (time parsing, labels, JSON checks).
* ``sources``   - readers for tables, JSON files, text and topic streams.
* ``sinks``     - JSON appends, streaming file sinks, whole-table sinks.
* ``operators`` - the reusable transforms (ticks, series, quotes, text,
  nested records, invoices).
* ``streaming`` - stateful streaming helpers and the streaming jobs.
* ``plans``     - named, ready-to-run jobs over a folder of tables.
"""

__all__ = ["functions", "sources", "sinks", "operators", "streaming", "plans"]
