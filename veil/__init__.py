"""veil: de-identification of large tables as lazy Spark DataFrame operators.

Families: preparation, suppression, statistics, generalization,
pseudonymization, randomization and privacy models (k-anonymity, l-diversity,
t-closeness). See :mod:`veil.operators`.
"""

__version__ = "0.1.0"
