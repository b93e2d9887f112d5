"""panelcast: next-day forecasting of entity-by-day panels built from messy event logs, on Spark.

The package turns a raw check-in log (one row per tracked item, person and day) into a
daily panel, builds lag features and calendar-exact next-day targets, screens features,
fits linear and tree regressors under a temporal hold-out and person-grouped
cross-validation, and reports skill against the "tomorrow equals today" baseline.

Layout:
    functions/  column expressions (lenient parsing, guarded statistics, bins, normal quantiles)
    sources/    readers and writers with explicit schemas
    operators/  DataFrame-in, DataFrame-out building blocks
    plans/      named jobs of (spark, data_dir) that compose operators over stored tables
    streaming/  incremental panel maintenance (micro-batch upserts with restartable progress)
"""

__all__ = ["spec"]
