"""recordflow: batch and streaming record-processing jobs written as Spark DataFrame plans.

The package is organised by concern:

* ``recordflow.functions`` - scalar Column expressions (tokenising, splitting, parsing).
* ``recordflow.sources``   - readers and writers for tables, text lines, key/value files
  and sequence files.
* ``recordflow.operators`` - DataFrame -> DataFrame operators: filters, joins, counts,
  ordering, unions, routing, positions, sketches and keyed (upsert) tables.
* ``recordflow.plans``     - complete jobs over the record tables, one function per job,
  each taking ``(spark, data_dir)`` and returning a DataFrame.
* ``recordflow.streaming`` - Structured Streaming versions of the counting and filtering jobs.
"""

__version__ = "0.1.0"
