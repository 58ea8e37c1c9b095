"""custodian: data-governance analytics on Apache Spark.

From catalog snapshots (schemas, owner tags, tables, grants) and platform logs
(audit, lineage, query history, billing usage) it answers what a data owner
owns, who may read it, how fresh it is, who touched it, where it flows and
what it consumes. It also generates deterministic demo business tables and the
sales, marketing and finance marts built from them.

Every operator is a function from DataFrames to a lazy DataFrame; the jobs in
``custodian.plans`` read tables, call operators and write results.
"""

__version__ = "0.1.0"
