"""DataFrame operators: call cleaning, audits, attendance, agent states, KPIs and privacy."""
