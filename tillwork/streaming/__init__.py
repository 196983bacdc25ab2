"""Streaming jobs that update tables incrementally from new files or published changes.

Each job reads new files and updates its table in ``out_dir``. Restarted with the same folder, it
resumes from its checkpoint. Without an ``interval`` it processes all available data and returns
the table; with a trigger interval, such as ``"1 minute"``, it runs until stopped.

Documents can be backdated and events can arrive weeks late, and all must be counted. Per-key state
is therefore retained indefinitely, in RocksDB or in state tables next to the output. Only the
daily close jobs use a watermark: they evict the state of closed days and count late records.
"""
