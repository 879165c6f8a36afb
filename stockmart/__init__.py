"""Load, audit and analyse a distribution-centre stock fact table with Spark."""
