"""Output sinks: tables, reports and documents for downstream consumers."""
