"""Domain-agnostic DataFrame operators for dated rows, ordering, graphs and change detection."""
