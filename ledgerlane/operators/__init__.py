"""DataFrame-to-DataFrame operators: decisions, audits and reports."""
