"""DataFrame-in, DataFrame-out operators: profiling, estimates, tests, chart data, audits."""
