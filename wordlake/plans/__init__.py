"""Jobs over a folder of input tables.

Every public function here takes ``(spark, tables_dir)`` plus keyword
parameters, reads the input tables it needs from ``tables_dir`` and returns a
DataFrame (jobs that write tables return a small summary of what they wrote).
"""
