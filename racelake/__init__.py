"""Motor-racing analytics on Spark: a lakehouse, strategy reports, models, graphs and live timing."""

__version__ = "0.1.0"
