"""chainpulse: storage-network health metrics as Spark DataFrame jobs.

The package turns raw chain-index exports (block headers, token economics,
network power, rewards, sectors, deals and stored price payloads) into hourly
and daily health series.  Every metric is a lazy DataFrame transform built from
a few reusable operators:

* ``sources``    declared schemas, table loading, price payload parsing
* ``functions``  Column helpers: big-number text, unit scaling, time buckets
* ``operators``  block-weighted time attachment, calendars, running windows,
                 latest-row selection, reshaping
* ``plans``      the metrics themselves, plus the report, audits and merges
* ``streaming``  Structured Streaming versions of the incremental series
"""

__version__ = "0.1.0"
