"""School enrolment continuity on Spark.

From raw administrative extracts of one admission year, the library works out
which courses each school offers next year (the *offer*), which enrolled
students keep a guaranteed place and where (the *roster*), and how those
places divide by region and type of school (the *reports*). Every step is a
DataFrame transformation built from Spark's own expressions, so the same code
runs on a laptop and on a cluster.
"""

from plazas.rules import RULES, Rules

__all__ = ["RULES", "Rules"]
