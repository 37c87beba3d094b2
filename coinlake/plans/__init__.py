"""Tables and jobs: silver loads, gold history, KPI slices, reports and refresh runs."""
