"""shopquant: Spark jobs for a shop-review and market-data platform.

The package decodes review, checkout, click and stock-quote topics, scores
review sentiment, lands data in date-partitioned files, keeps keyed tables
current with idempotent upserts, builds product catalogs from raw review
exports and answers leaderboard and history questions.  Everything is built
from DataFrame and Structured Streaming operations so that the same code runs
on a laptop and on a large cluster.

Layout:

* ``sources``   - readers for tables, topic envelopes (batch and stream) and CSV/TSV dialects
* ``functions`` - Column-level helpers: codecs, parsing, text, dates, ids, sentiment
* ``operators`` - reusable DataFrame operators: keyed upserts, top-k, dense ids, sessions, components
* ``plans``     - the batch jobs, each a DataFrame -> DataFrame function plus a runner over a data folder
* ``streaming`` - the streaming jobs: landing, archive, document indexes and live reports
"""

__version__ = "0.1.0"
