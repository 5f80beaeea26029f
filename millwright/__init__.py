"""Shop-floor analytics on Spark: builds shift facts, audits, reports and models from factory feeds."""

__version__ = "0.1.0"
