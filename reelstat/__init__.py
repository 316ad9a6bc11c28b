"""reelstat: film-rating analytics on Spark.

The package turns a knowledge-base entity dump, a scraped ratings file and a
log of film-detail service replies into clean movie tables, tag effect tests,
exploration statistics and regression models, all as DataFrame and MLlib jobs.

Layout:

- ``sources``: readers and writers for the raw tables and output files.
- ``functions``: Column -> Column helpers (claim values, dates, awards, replies, tail probabilities).
- ``operators``: DataFrame -> DataFrame building blocks (tags, rank test, profiles, encodings, fits).
- ``models``: distributed regressors, splits, scaling and tuning.
- ``plans``: the jobs, composed from the above.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
