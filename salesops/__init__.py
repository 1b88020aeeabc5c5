"""Sales-operations analytics on Spark.

Funnel stages, weekly cohorts, milestone timings, contact attribution, lead ownership, monthly
quota attainment and rep productivity, computed from leads, call tasks and personnel tables with
built-in Spark expressions. Operators are plain ``DataFrame -> DataFrame`` functions; the
``plans`` package wires them to tables on disk and the ``streaming`` package runs the
incremental jobs.
"""

from salesops.config import ActivityConfig, FunnelConfig, DEFAULT_AS_OF

__all__ = ["ActivityConfig", "FunnelConfig", "DEFAULT_AS_OF"]
