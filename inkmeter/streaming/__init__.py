"""Structured Streaming jobs that incrementally update stored tables.

No watermark is set: device clocks can run hours ahead and events can arrive weeks late, so a watermark would
drop valid events. Results are independent of micro-batch boundaries and batch order.

Each job takes ``(spark, data_dir, settings, output_dir, every)``. It processes the files that have arrived
since its last run and returns the stored table. If ``every`` is set, it polls at that interval until stopped.
"""
