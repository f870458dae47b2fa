"""Assignment and salary histories, headcount, service, pay equity and reporting lines."""
