"""Reports, grouped by department.

Every report is a function of ``(spark, source, ...)`` that returns a DataFrame. ``source`` is
anything :func:`tillwork.open_tables` accepts. A report with an ``out_dir`` argument also publishes
its detail tables there, and computes its result from the published data.
"""
