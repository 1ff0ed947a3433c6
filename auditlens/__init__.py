"""auditlens: rank source files by their risk of holding an undisclosed vulnerability.

The library turns version-control history and public vulnerability feeds into a
point-in-time training dataset, trains a class-weighted boosted-tree model with
Spark MLlib, and returns rankings, reports and per-feature explanations as
DataFrames.  Every step is a Spark job over whole tables.

Sub-packages:

* ``sources``   - readers and writers for the raw tables, feeds, datasets, models
* ``functions`` - column expressions (patch and blob line counts, paths, captions)
* ``operators`` - DataFrame-to-DataFrame steps (graph walks, snapshots, CVEs,
  features, sampling, model, explanations, reports)
* ``plans``     - whole jobs composed from operators, each reading a data folder
* ``streaming`` - Structured Streaming versions of the upsert and scoring jobs
"""

from auditlens.schema import FEATURES, KEY

__all__ = ["FEATURES", "KEY"]
