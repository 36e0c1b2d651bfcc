"""rankflow: link-analysis jobs for large directed graphs on Apache Spark.

The package scores the vertices of a directed, unweighted graph by iterated
random-walk ranking (damped, undamped, or the "lossy" variant that drops the
teleport share of unreached vertices and truncates the dangling share), and
provides the surrounding batch and streaming jobs: validating raw edge, state
and generator-spec text files, building adjacency and rank state, profiling
graphs, and reading and writing the text formats ranking runs exchange.

Every job is a composition of DataFrame operations; no Python UDF sits in a
hot path. Subpackages:

- ``functions``  column expressions shared by the jobs (parsing, formatting)
- ``sources``    readers and writers of the text formats and input tables
- ``operators``  graph operators and the iterated ranking engine
- ``plans``      end-to-end jobs built from the operators
- ``streaming``  incremental ingest of landing edge files
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
