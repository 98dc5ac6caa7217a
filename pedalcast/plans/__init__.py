"""Whole jobs: each takes a Spark session and the folder holding the input
tables (``rides``, ``ride_fixes``, ``hour_facts`` as Parquet), runs the
operators and returns the job's result as a DataFrame.

Jobs that publish tables write them under the shared folder named by
``spark.checkpoint.dir`` (see ``pedalcast.workspace``), in a sub-folder per
input folder, overwriting on rerun.
"""
