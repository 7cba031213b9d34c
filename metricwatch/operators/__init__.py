"""Table-level operators: cleaning, quality checks, KPIs, drift detection, causes and reports."""
