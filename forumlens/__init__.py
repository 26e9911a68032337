"""forumlens: Spark-native analytics over snapshots of a link-sharing discussion forum.

A crawler reads the ranked front listing of a forum at regular times (snapshots, called feeds),
stores every listed post and every comment of its threads once (first version wins), and records
per snapshot each post's rank, points and comment count and each comment's position on its
page.  This library loads those five tables (plus the raw-page landing zone and a stop-word list),
answers lookups and ranked statistics over the latest snapshot, the last day, the last week or all
time, parses raw pages into rows, appends new crawls, and runs the same work as Structured
Streaming jobs.  Every operator takes and returns DataFrames; no operator collects data to the
driver.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Ship the library's code with the Python functions handed to executors (page parsing,
# heavy-hitter candidates), so tasks do not depend on the package being installed where they run.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
