"""Structured Streaming forms of the jobs: bounded runs of a stream to completion,
checkpointed file sinks, and keyed tables maintained from update streams."""
