"""The person extract (one nested document per worker) and its output formats."""
