"""Models trained on staff and payroll history."""
