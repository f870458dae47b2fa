"""File-based storage for output tables and intermediate results.

Jobs never delete earlier output. Each write goes to a new folder and is committed only once
it is logged, so readers still see the previous state if a job fails mid-write.
"""
