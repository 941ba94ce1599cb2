"""Shipment analytics and on-time delivery prediction on Apache Spark."""
