"""Column expressions: time, money, JSON payloads, routing and validation rules."""
