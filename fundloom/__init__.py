"""Performance analytics for exchange-traded funds on Apache Spark."""
