"""Jobs: loading and validation, reports, analyses and batch entry points."""
