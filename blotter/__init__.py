"""blotter: Spark jobs for analysing large tables of police incident records.

The package is organised the way the work flows:

* ``blotter.functions`` - column expressions that read raw incident text
  (times, flags, codes, calendar keys) without leaving the JVM.
* ``blotter.sources`` - reading the incident tables, parsing raw CSV extract
  lines, and writing exports.
* ``blotter.operators`` - reusable DataFrame -> DataFrame building blocks:
  current-version selection, zero-filled panels, paired tests, correlation,
  sketches, graph components, histograms and the weekly count model.
* ``blotter.plans`` - the named jobs a data team runs, each a function of
  ``(spark, data_dir)`` returning a lazy DataFrame.
* ``blotter.streaming`` - Structured Streaming versions of the jobs that must
  stay current as new records arrive.
"""

__version__ = "0.1.0"
