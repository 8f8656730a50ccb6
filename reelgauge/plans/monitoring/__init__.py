"""Cluster monitoring: CPU and memory dashboard panels and metric history."""
