"""ridgeline: analytics jobs on Spark DataFrames.

The package takes raw tables (web server logs, club bookings, survey rows,
rating files, stored web pages, daily prices, store orders) through cleaning,
joining and profiling to statistical models, all as Spark jobs.

Sub-packages:

* ``sources``   - readers and writers for files and catalog tables.
* ``functions`` - column-expression builders and small numeric helpers.
* ``operators`` - reusable DataFrame -> DataFrame operators.
* ``plans``     - the analyses, one module per subject area.
* ``streaming`` - Structured Streaming jobs.
"""

__version__ = "0.1.0"
