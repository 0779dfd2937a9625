"""vigie: Spark jobs for health-facility oversight reporting.

The package turns weekly complaint, incident-report, inspection-mission and
decision feeds into facility-level reports, data-quality checks and dated CSV
exports. Everything is expressed with the DataFrame API so that Catalyst plans
the work and it runs the same on a laptop and on a large cluster.

Layout:

- ``vigie.functions``: column expressions (trimming, ids, dates, flags, reasons).
- ``vigie.operators``: DataFrame-to-DataFrame building blocks (current versions,
  token explosion, pivots, checks, graph components, sampling, merges).
- ``vigie.sources``: reading feeds and history, CSV export, landing folders,
  ledgers and table copies.
- ``vigie.plans``: the reports and analyses composed from the operators.
- ``vigie.streaming``: Structured Streaming versions of the incremental jobs.
- ``vigie.jobs``: one function per job taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
