"""dupewise: catalogue large file collections and plan their deduplication on Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``sources``   read the catalog tables, scan directory trees and archives, read and write scanner CSV;
* ``functions`` column expressions for paths, numbers, times and digests;
* ``operators`` duplicate detection, ranking, the deletion plan, approval rules, reports;
* ``plans``     end-to-end jobs that read a catalog folder and produce (and optionally write) a result;
* ``streaming`` Structured Streaming jobs that keep results current as rows arrive.

Nothing in the package deletes or moves a catalogued file: it stops at a reviewable plan.
"""

__version__ = "0.1.0"
