"""End-to-end plans: dashboard queries, harmonisation builds and release reports."""
