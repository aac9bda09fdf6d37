"""Rail operations analytics on Spark.

Timetables (``run_plans``), recorded stops (``stop_records``), landed API
pages, topic messages, board polls and a publish ledger go in as tables or
streams; departure boards, planned-versus-actual delays, audits and
dashboard summaries come out as DataFrames.

Subpackages:

* ``functions``  - column expressions (clock text, timestamps, delays, status).
* ``sources``    - table loading, landed-page parsing, topic decoding and sinks.
* ``operators``  - reusable DataFrame operators (dedup, endpoints, board selection).
* ``plans``      - end-to-end jobs and reports built from the operators.
* ``streaming``  - Structured Streaming ingests and stateful jobs.
"""

__version__ = "0.1.0"
