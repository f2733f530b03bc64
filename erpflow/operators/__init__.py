"""DataFrame operators: typed tables, monthly facts, rules, clustering, checks, KPIs, reports."""
