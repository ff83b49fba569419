"""Streaming versions of the main results, over a landing folder that grows.

Each job reads a raw line table with a file stream source, keeps its totals
in Structured Streaming state (update mode, no watermark, so late rows are
never dropped) and hands every micro-batch's updated totals to
``foreachBatch``, which writes them under the batch id.  A micro-batch that
is replayed after a failure writes the same folder again, and the
checkpoint restores state and source offsets, so a restart neither loses
nor recounts rows.  Rejected lines go to a quarantine folder through a
second query with Spark's exactly-once file sink.
"""
