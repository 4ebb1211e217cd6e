"""tagtrail: keyword and event analytics over ad-exchange activity logs, on Spark.

The library turns raw bid log lines, a tag (keyword) dictionary, a city dictionary and saved
pages of public event listings into an enriched log, a per-day, per-city keyword report and a
keyword event report (attendance and most frequent description words), plus audits, sketches
and streaming variants of the same jobs.

Everything is a function from DataFrames (or Columns) to DataFrames (or Columns) built from
Spark built-ins, so Catalyst plans the whole job and no operator collects data to the driver.
"""

__version__ = "0.1.0"
