"""Tests for crewledger."""
