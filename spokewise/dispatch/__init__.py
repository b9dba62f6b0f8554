"""Dispatch planning for rebalancing crews: prioritization, pickup selection and routing."""
