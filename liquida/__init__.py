"""Monthly settlement, data-quality and change-feed processing on Spark DataFrames.

The package is organised by role:

* ``liquida.sources``   - typed table loading and idempotent table writers;
* ``liquida.functions`` - column expressions (exact money, periods, text) and SQL functions;
* ``liquida.operators`` - reusable DataFrame operators (lookups, numbering, checks, change feeds);
* ``liquida.plans``     - the settlement jobs and reports composed from the operators;
* ``liquida.streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
