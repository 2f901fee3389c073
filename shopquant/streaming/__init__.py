"""Streaming jobs over the platform's topics.

Every job reads a topic with Structured Streaming and is restartable from a
checkpoint:

* file sinks (landing, raw archive) commit each micro-batch through the sink's
  own log, so a restart neither loses nor repeats rows;
* document indexes add each micro-batch to a table, and their views take the
  winning message per document, so a replayed batch changes nothing;
* live reports (hourly revenue, click sessions, daily review stats, heavy hitters,
  latest prices) and product profiles keep the current row per id in the state
  store and add the changed rows to a table, from which the report is read.  Late
  messages count however late, and a later copy may replace what an earlier one said.
"""
