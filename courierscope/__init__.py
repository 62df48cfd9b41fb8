"""courierscope: delivery-order analytics on Apache Spark.

Profiles and cleans raw order exports, reports delivery times by traffic,
weather, city and courier, encodes and decodes orders as JSON messages, reads
the files a KPI stream leaves behind, and runs the per-batch KPI stream itself.
Every operator is a function from DataFrame to DataFrame built from Spark's
built-in expressions, so Catalyst plans it and whole-stage codegen runs it.
"""

__version__ = "0.1.0"
