"""Query plans: analyses, data marts, the load and its reports."""
