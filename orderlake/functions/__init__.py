"""Column expressions shared by the operators: money aggregates, time buckets, JSON codecs."""
