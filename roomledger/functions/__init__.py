"""Column builders: validation rules, parsing, hashing and KPI formulas."""
