"""Structured Streaming jobs: live stagger counting, the record processor and
incremental ingestion of newly arrived feed files.  Each keeps its progress
and state in a checkpoint under a shared folder and writes with
exactly-once file sinks, so a stopped job resumes without lost or repeated
output."""
