"""Registry of the reference statements kept beside each job.

Each statement is DuckDB SQL over the input tables registered as views
under their own names, and states what the job of the same name returns.
Jobs whose results come from iterative fits have no statement.
"""

from __future__ import annotations

from wideclass.plans import export_jobs, metric_jobs, model_jobs, sparse_jobs


def tolerant_statements() -> dict[str, str]:
    """Statements that agree with their job only within a relative 1e-9.

    Spark's scaler accumulates moments in its own order, so deviations near
    1e8 (and test-side values scaled to 1e10) differ from DuckDB's in the
    last digits.
    """
    return {"scaler_stats": model_jobs.SCALER_STATS_SQL, "standardize": model_jobs.STANDARDIZED_ROWS_SQL}
