"""Structured Streaming jobs.

Readings can arrive months late, and a faulty clock can timestamp one years ahead, so none of these jobs uses a
watermark: it would drop valid rows. Each function returns a writer for ``runner.start``. Every sink is idempotent when
a batch is replayed, so a job can be stopped at any time and restarted from its checkpoint.
"""
