"""Payroll registers, cost reports, reconciliations and statistics."""
