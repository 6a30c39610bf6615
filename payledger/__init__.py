"""payledger: payment-ledger data jobs on Spark.

The package turns the data work of a gateway payment integration into Spark
jobs over whole tables and streams: it settles the transaction ledger from
signed gateway webhooks, screens purchase, refund and void commands into
gateway request tables, maintains stored payment methods and their recurring
tokens, checks loads for conformance and produces operational reports.

Layout:

* ``sources``    -- fixed-schema table readers.
* ``functions``  -- column expressions shared by the jobs (flag decoding,
  JSON bags, HMAC signatures, minor-unit amounts, settings fallback).
* ``operators``  -- DataFrame -> DataFrame transformations.
* ``plans``      -- jobs that read a table folder, run the operators and write
  their sinks; one function per named query.
* ``streaming``  -- Structured Streaming versions of the webhook jobs.
"""

__version__ = "0.1.0"
