"""DataFrame-to-DataFrame jobs: projections, merges, matching, queues, checks and reports."""
