"""podium: Spark jobs for a conference platform's data.

The platform records every change and every report request as one JSON
command line.  This package turns such command logs (batch or streaming)
into validated state tables of accounts, conferences, talks, registrations,
attendance, grades and friendships, audits those tables, and answers the
platform's reports for every user at once.

Layout:

- ``sources``   reading the stored tables and the command log, writing results
- ``functions`` column expressions: JSON decoding, argument parsing, catalogs
- ``operators`` DataFrame -> DataFrame building blocks (reports, checks, replay)
- ``plans``     ready-made jobs taking ``(spark, data_dir)``
- ``streaming`` Structured Streaming versions of the log jobs
"""

__all__ = ["session"]
