"""Structured Streaming jobs over the landed tables.

Each job reads its landed tables with ``spark.readStream`` (new files are new
input), keeps its offsets in a checkpoint under the shared storage root, and
runs with an ``availableNow`` trigger: every call processes what has landed
since the last call and stops. Outputs are written once per micro-batch, so a
batch replayed after a failure replaces its own earlier attempt instead of
adding to it.
"""
