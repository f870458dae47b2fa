"""Reports on employee benefit costs, enrolments and payroll reconciliation."""
