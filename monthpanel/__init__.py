"""Monthly snapshot consolidation on Spark.

Turns monthly landed extracts (payroll, staff registry, leave and notes) into
bronze, silver and gold layers with one row per person per month, plus the
data-quality and analytics reports that go with them.
"""

__version__ = "0.1.0"
