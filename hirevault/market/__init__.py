"""Demand and salary reports that supplement the three marts."""
