"""Spark analytics for identity-service activity counts.

The library turns raw extracts of enrolment, demographic-update and
biometric-update counts into cleaned fact tables, a shared district-month
rollup, descriptive analyses (coverage, update demand, rural/urban child
share, centre capacity), a boosted-tree demand model and a district
segmentation.  Every operator takes and returns Spark DataFrames.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
