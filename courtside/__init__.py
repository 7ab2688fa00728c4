"""courtside: college-basketball matchup analytics as Spark DataFrame and MLlib jobs.

The package turns raw box scores, saved rating pages, seeds and ranking snapshots into
per-game efficiency metrics, team-season profiles, a mirrored tournament training set,
fitted and compared classifiers, and a win probability for every requested pairing.

Layout:
    sources/    typed readers and writers for the input and output tables
    functions/  Column-expression building blocks (metrics, HTML text, numeric helpers)
    operators/  DataFrame -> DataFrame steps (cleaning, roll-ups, ratings, features,
                splits, evaluation, models)
    plans/      whole jobs of (spark, data_dir) that read tables and return results
    streaming/  Structured Streaming versions of the ingest and record jobs
"""

__version__ = "0.1.0"
