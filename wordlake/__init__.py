"""wordlake: Spark jobs for language-learning practice logs.

Raw practice traces (one row per word practised in a lesson) are loaded into a
date-partitioned base table, checked, staged to the English-interface cohort and
summarised into daily, per-user-language and per-user marts, from which the
dashboard report tables are built.  Everything runs as DataFrame / Spark SQL
plans; see README.md for the module map.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
