"""starmart: Spark jobs that turn raw music-service logs and travel records into
checked, query-ready star schemas and reports.

Subpackages:

- ``functions``: column expressions (epoch conversions, calendar parts, safe casts).
- ``operators``: generic DataFrame operators (keys, keyed loads, lookups, checks, layout).
- ``sources``: readers and writers for JSON, CSV, SAS, Parquet, code dictionaries and JDBC.
- ``plans``: the music star, the session query tables and the travel model.
- ``streaming``: incremental refresh of the star and the query tables.

``python -m starmart --list`` lists the jobs; ``python -m starmart JOB INPUT`` runs one.
"""

__version__ = "0.1.0"
