"""Jobs over a table folder: read the inputs, run the operators, write sinks.

Each public function of :mod:`payledger.plans.queries` takes
``(spark, tables_root)`` and returns the job's main result as a DataFrame.
"""
