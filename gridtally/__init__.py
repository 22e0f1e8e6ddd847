"""gridtally: usage accounting for shared compute, cloud and storage resources on Spark.

Batch-scheduler and gateway logs, and usage messages exchanged between sites,
are turned into validated, deduplicated tables; jobs are attributed to users,
communities and the benchmark in force when they ended; cumulative VM counters
become monthly usage; and benchmark-normalised monthly summaries, reports and
exports are produced.  Every job is a DataFrame transformation, so Catalyst
plans it and the work spreads over the cluster.
"""

from gridtally.session import prepare_session, read_table

__all__ = ["prepare_session", "read_table"]
