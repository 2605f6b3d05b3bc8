"""Job entry points: each takes (spark, source_dir) and returns the job's result DataFrame.

`source_dir` is a folder holding the landing tables as `<table>.parquet`. The entry points
fix the run clock to `RUN_TS` so results are reproducible; library callers pass their own.
"""
