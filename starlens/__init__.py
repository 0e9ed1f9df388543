"""starlens: sales analytics over a retail star schema, written as Spark DataFrame jobs.

The package answers the usual questions a sales team asks of an order-line fact table
with customer and product dimensions: data profiling, headline measures, breakdowns by
dimension, rankings, time trends, running totals, period-over-period comparisons,
part-to-whole shares, rule-based segments, customer and product lifetime reports,
load-quality checks, catalogue ingestion and streaming upkeep of the same reports.

Layout:
    sources    loading the star and parsing raw catalogue deliveries
    functions  column expressions shared by the operators (dates, rounding, labels)
    operators  general DataFrame -> DataFrame building blocks
    plans      the named analyses, each a function of (spark, star directory)
    streaming  Structured Streaming jobs that keep results current as lines arrive
"""

__version__ = "0.1.0"
