"""Predefined jobs, with one subpackage per dataset.

Each job takes ``(spark, data_dir)`` and returns its main DataFrame. Jobs with additional outputs also take
``out_dir`` and write them there. If a job has a SQL equivalent, it is stored next to the code as ``<job>.sql``.
"""
