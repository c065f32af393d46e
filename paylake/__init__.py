"""paylake: a PySpark library for a payments data lake.

Raw payment events become bronze (flat text), silver (typed, masked and
risk-scored) and a gold star schema, with cohort, risk, customer and
data-quality reports on top.  See ``paylake.jobs`` for runnable jobs.
"""

__version__ = "0.1.0"
