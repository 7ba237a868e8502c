"""Demand, revenue, traffic and zone network reports that supplement the dashboard."""
