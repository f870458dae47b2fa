"""Workforce and payroll reporting on Apache Spark."""

from crewledger.session import build_session
from crewledger.sites import Site
from crewledger.sources.conformance import SchemaMismatch
from crewledger.sources.tables import Tables

__all__ = ["SchemaMismatch", "Site", "Tables", "build_session"]
__version__ = "0.2.0"
