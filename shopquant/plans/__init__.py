"""Batch jobs.  Each module holds DataFrame -> DataFrame functions and, at the
bottom, ``run_*`` functions taking ``(spark, data_dir)`` that read the stored
tables of a data folder and return the job's result."""
