"""Payroll balances, the general-ledger journal and its reconciliation controls."""
