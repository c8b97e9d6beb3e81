"""Load, clean and analyse monthly cab trip files with Spark."""

__version__ = "0.1.0"
