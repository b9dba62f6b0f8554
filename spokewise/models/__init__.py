"""The eight models between the landing table and the dashboard.

    snapshots -> staging -> velocity -> zoning -> alerts, zone health, latest state
    snapshots -> audit;  staging and audit -> KPIs

Each module provides a DataFrame transformation, which `plans.build` composes, and a job that builds
only that model from a data directory. A job without a `target` writes to a scratch directory.
"""
