"""Fuel-price batch jobs, with one module per subject area.

Business logic lives in DataFrame transformations. A job is a function of ``(spark, data_dir)``
that applies them to the input tables in ``data_dir``; jobs that write output also take an
``output_dir``.
"""
