"""Read-only data quality checks for exports before a load and warehouse tables after it."""
