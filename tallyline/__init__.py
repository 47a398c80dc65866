"""Project-accounting analytics on Spark.

Replicated business tables (soft-deleted rows, versioned history, repeated
file uploads and nested snapshot documents) are turned into current and
as-of datasets, and from them percentage-of-completion revenue, job status,
ledger reconciliations, receivables, payables, payroll costing, export feeds
and data-quality checks.  Every transformation is a DataFrame function built
on Spark's public API.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
