"""Structured Streaming forms of the jobs: stateful keyed operators and long-running queries.

``stateful`` holds per-key state operators (``applyInPandasWithState``);
``jobs`` wires sources, operators and sinks into queries that keep their
progress in a checkpoint folder under the session's ``spark.checkpoint.dir``.
"""
