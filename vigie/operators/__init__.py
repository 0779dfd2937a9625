"""DataFrame-to-DataFrame building blocks composed by the reports."""
