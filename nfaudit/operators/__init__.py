"""DataFrame operators of the audit: recomputation, summaries, marts, alerts and checks."""
