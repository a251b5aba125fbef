"""DataFrame operators: staging, intermediate models, marts, star schema,
data-quality checks, lifecycle events, KPI reports and audits."""
