"""Jobs over a folder of tables: each function takes ``(spark, root)``.

``root`` is a folder holding one ``<table>.parquet`` per table of the
employee, department, project and assignment data set. The functions read
whole tables, compose the operators and return a lazy DataFrame; the jobs
that persist state write under the session's checkpoint folder.
"""
