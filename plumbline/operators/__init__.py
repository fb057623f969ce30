"""DataFrame-to-DataFrame operators; columns, rules and thresholds are arguments."""
