"""snapgrid: Spark table operators for monthly-snapshot health-production data.

The package is organised by role:

* ``functions``  - column expressions (parsing, flags, care-level cascades);
* ``operators``  - generic DataFrame operators (first row per key, as-of join,
  integrity checks, nesting, sketches, graph components);
* ``sources``    - reading source tables and CSV extracts, the warehouse store;
* ``plans``      - the health-production jobs built from the operators;
* ``streaming``  - Structured Streaming versions of the ingest jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
