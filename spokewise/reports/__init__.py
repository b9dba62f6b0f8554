"""Read-only reports on the stored history, for dashboards, planners and feed operators."""
