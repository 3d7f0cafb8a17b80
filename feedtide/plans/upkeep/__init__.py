"""Store maintenance: merges, corrections, type conversion and reconciliation."""
