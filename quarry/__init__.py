"""quarry: everyday data-engineering jobs expressed as Spark DataFrame plans.

The package is organised by role:

* ``quarry.sources``   -- table readers, staged-file readers, versioned table store, sinks
* ``quarry.functions`` -- Column expressions (money, lenient time parsing, text folding, ...)
* ``quarry.operators`` -- reusable DataFrame -> DataFrame operators, one module per family
* ``quarry.plans``     -- the named jobs, each a function of ``(spark, data_dir)``
* ``quarry.streaming`` -- Structured Streaming jobs with restart-safe sinks
"""

from quarry.session import build_session, work_root

__all__ = ["build_session", "work_root"]
