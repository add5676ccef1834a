"""lakeprep: raw operational feeds to an analytics-ready warehouse, on Spark.

Subpackages:

* :mod:`lakeprep.functions`  column-level cleaning (trim, ids, numbers, dates, value maps)
* :mod:`lakeprep.operators`  table-level operators: rule-checked cleaning, latest row per
  key, surrogate keys, slowly changing dimensions, integrity checks, profiling, mappings
* :mod:`lakeprep.sources`    raw and result tables, CSV landing and landing checks
* :mod:`lakeprep.streaming`  continuous landing and current-state upserts
* :mod:`lakeprep.plans`      multi-step jobs: Silver refresh, Gold load, warehouse refresh
* :mod:`lakeprep.freight`    the freight carrier's feeds, Silver tables, star schema and reports
"""

__version__ = "0.1.0"
