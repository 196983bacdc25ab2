"""Maintenance jobs for data import, table repair and validation.

Jobs that change data never modify their input in place. They publish a new snapshot to ``out_dir``,
committing all changed tables atomically, and return a DataFrame describing the changes. The
snapshot can be read like any other source, and ``out_dir`` may be the job's input directory.
"""
