"""DataFrame-to-DataFrame operators: detection, ranking, the plan, approvals and reports."""
