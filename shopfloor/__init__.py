"""Spark-native cost and labor analytics for a machine shop.

The package turns labor bookings, routings, burden rates and purchase history
into work-order trends, planned hours, work-center load, process and wait days,
outside-service cost trends, purchase price trends, outlier-free material costs
and each part's last vendor.  Every result is a lazy DataFrame plan built from
the operators in :mod:`shopfloor.operators` and the column expressions in
:mod:`shopfloor.functions`; the jobs in :mod:`shopfloor.jobs` write them out.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs", "queries"]
