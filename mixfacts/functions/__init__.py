"""Column expressions: calendar periods, arithmetic on measures, and code hierarchies."""
