"""Audit, quality-gate, enrich, publish and analyse monthly taxi trip files."""
