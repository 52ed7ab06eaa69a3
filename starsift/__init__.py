"""Cleaning, sentiment modelling and business analytics for customer reviews on Apache Spark."""
